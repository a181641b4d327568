"""Medallion pipelines on PySpark: ingestion, cleaning, validation, aggregation and recovery."""

__version__ = "0.1.0"
