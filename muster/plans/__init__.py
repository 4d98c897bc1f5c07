"""Batch jobs. Each takes ``(spark, data_dir)``, plus an ``output_dir`` if it writes output."""
