"""Readers and writers for input tables, incoming CSV files, prediction files and upserted tables."""
