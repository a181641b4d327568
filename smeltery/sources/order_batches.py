"""Ingest raw order batches, whose order timestamps arrive as strings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import parse_instant, add_audit_timestamp
from smeltery.schemas import ORDER_BATCHES, conform_to_schema


def as_batch(df: DataFrame, received_at: datetime | None = None) -> DataFrame:
    """Mark records as one batch with a shared ``received_at`` timestamp, defaulting to now."""
    return add_audit_timestamp(df, "received_at", received_at)


def cast_order_batches(batches_df: DataFrame) -> DataFrame:
    """Cast to bronze, nulling invalid order times and using ``received_at`` as ``ingested_at``."""
    return (
        conform_to_schema(batches_df, ORDER_BATCHES, "order batches")
        .withColumn("order_timestamp", parse_instant("order_timestamp"))
        .withColumnRenamed("received_at", "ingested_at")
    )


def unreadable_order_times(batches_df: DataFrame) -> DataFrame:
    """Return records whose order timestamp is non-null but unparseable, with the raw string."""
    is_unparseable = F.isnotnull("order_timestamp") & F.isnull(
        parse_instant("order_timestamp")
    )
    return batches_df.where(is_unparseable).select(
        "record_id",
        "order_id",
        "received_at",
        F.col("order_timestamp").alias("timestamp_text"),
    )
