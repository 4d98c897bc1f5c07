"""Passenger survival modelling on Spark, from raw file ingestion to prediction sets."""

__version__ = "0.1.0"
