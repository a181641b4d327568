"""Deduplication by key and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prefix the keys with their hash to speed up windows and sort-based aggregations.

    Grouping is unchanged. Spark sorts on a key's first eight bytes where possible, which is
    ineffective for ids with a common prefix, such as ``WEB-0010027195``.
    """
    return [F.hash(*keys).alias("_key_hash"), *keys]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Null keys form one group. Spark applies the limit in every task before the shuffle
    (``WindowGroupLimit``), so even a heavily skewed key shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(hash_prefixed_keys(*keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``, whose last column should break ties."""
    return top_per_key(df, keys, [F.desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )
