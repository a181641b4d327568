"""Helpers for unions, joins, key-based filtering and row replication."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.session import get_shuffle_partitions, get_size_in_bytes

COPIES_PER_CHUNK = 10_000
# Maximum number of rows to broadcast, assuming one or two numeric columns per row.
BROADCAST_ROWS = 2_000_000
# Data skipping: maximum key ranges per incremental batch, and the minimum table size to apply them.
KEY_RANGES = 64
WORTH_SKIPPING_BYTES = 32 * 1024 * 1024
# Above this many keys per range, the ranges exclude less than 1% of the gaps between keys.
KEYS_PER_RANGE = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, as they do in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(ids: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if it has at most ``BROADCAST_ROWS`` rows.

    Spark estimates a filtered table at its unfiltered size, and would correct that only after
    shuffling both sides of the join. Rows are counted unless ``max_rows`` gives an upper bound.
    """
    row_count = ids.count() if max_rows is None else max_rows
    return F.broadcast(ids) if row_count <= BROADCAST_ROWS else ids


def filter_by_key_ranges(
    stored_df: DataFrame, key: str, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows whose ``key`` is in single-column ``keys_df``, including null.

    The keys are summarized as a bounded number of range predicates that are pushed down to the
    Parquet scan. If files are clustered or sorted by the key, only their statistics and the
    matching pages are read.
    """
    if get_size_in_bytes(stored_df) < WORTH_SKIPPING_BYTES:
        return stored_df
    ranges = _compute_key_ranges(keys_df.toDF("key"))
    lows = ranges["low"]
    highs = ranges["high"]
    has_null = ranges["has_null"]
    predicates = [
        F.col(key).between(low, high)
        for low, high in zip(lows, highs)
        if low is not None
    ]
    return stored_df.where(
        reduce(operator.or_, predicates, F.isnull(key) & F.lit(any(has_null)))
    )


def _compute_key_ranges(keys_df: DataFrame) -> dict[str, list]:
    """Return ``low``, ``high`` and ``has_null`` for ranges that together cover every ``key``.

    High-cardinality input gets a single range. Splitting it would shuffle the keys twice and
    evaluate every range predicate on every stored row, with little extra data skipping.
    """
    bounds = (
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.bool_or(F.isnull("key")).alias("has_null"),
    )
    full_range = (
        keys_df.agg(*bounds, F.approx_count_distinct("key").alias("keys"))
        .toArrow()
        .to_pydict()
    )
    if full_range["keys"][0] > KEY_RANGES * KEYS_PER_RANGE:
        return full_range
    partitions = (
        keys_df.distinct()
        .repartitionByRange(KEY_RANGES, "key")
        .groupBy(F.spark_partition_id())
    )
    return partitions.agg(*bounds).toArrow().to_pydict()


class AffectedKeyFilter:
    """Splits a large table into rows an incremental batch may affect and rows it cannot.

    The batch's keys go into a Bloom filter of at most ``BROADCAST_ROWS`` 64-bit words, which is
    broadcast to avoid shuffling the table. False positives are treated as affected: they are rare
    for a few million keys, but approach the whole table at a billion.
    """

    def __init__(self, batch_df: DataFrame, keys: Sequence[str]):
        word_index, bitmask = self._place(keys)
        words_df = batch_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        self._filter = F.broadcast(words_df)
        self._leading_keys = batch_df.select(keys[0])

    def look_up(self, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the rows with the batch's keys, skipping files that cannot match."""
        return self.affected(
            filter_by_key_ranges(stored_df, keys[0], self._leading_keys), keys
        )

    def affected(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        return table.join(self._filter, self._may_contain(keys), "left_semi")

    def unaffected(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        return table.join(self._filter, self._may_contain(keys), "left_anti")

    def _may_contain(self, keys: Sequence[str]) -> Column:
        word_index, bitmask = self._place(keys)
        return (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )

    @staticmethod
    def _place(keys: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and the mask for its two bits."""
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.hash(F.lit(seed), *keys)
            )
            for seed in range(2)
        )
        return F.pmod(F.xxhash64(*keys), F.lit(BROADCAST_ROWS)), first_bit.bitwiseOR(
            second_bit
        )


def repeat_rows(
    rows: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Copies are generated in chunks that are repartitioned across tasks, so a row with a very high
    count does not cause skew.
    """
    data_cols = [name for name in rows.columns if name != count_col]
    num_copies = F.col(count_col)
    chunks_df = rows.where(num_copies > 0).withColumn(
        "_made", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size)))
    )
    copies_in_chunk = F.least(num_copies - F.col("_made"), F.lit(chunk_size))
    return (
        chunks_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *data_cols, "_made"
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies_in_chunk)))
        .select(*data_cols)
    )
