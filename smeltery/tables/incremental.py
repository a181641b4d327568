"""Incrementally updated tables, where each batch writes only its changes.

Writes are idempotent: batches are named, and one that was already applied is skipped. A job that
fails between two table writes can therefore safely reapply the batch to both.

Files are clustered and sorted by the table's first key, so a batch reads only the files that
overlap its key ranges. Choose a leading key whose new values fall in a narrow range.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.money import TOTAL_SCHEMA, add_totals, is_zero
from smeltery.operators.combine import (
    AffectedKeyFilter,
    union_all,
    filter_by_key_ranges,
)
from smeltery.operators.dedup import dedup_latest, hash_prefixed_keys
from smeltery.schemas import STRING, columns, conform_to_schema
from smeltery.tables.batched import BatchedTable
from smeltery.tables.plain import PlainLake, Table

# Batches are merged on read, so the newest ones are compacted once there are this many.
COMPACTION_THRESHOLD = 32


def open_batched_table(
    lake: PlainLake, table: Table, schema: StructType | None = None
) -> BatchedTable:
    """Open a table's batched storage, which is separate from the layer's plain tables."""
    location = lake.location(table.layer, "_batched", table.name)
    return BatchedTable(
        lake.spark, location, schema or table.schema, table.partition_by
    )


def append_increment(target: BatchedTable, batch_name: str, df: DataFrame) -> None:
    """Add a batch to an append-only table, compacting as needed to limit the folder count."""
    target.fold_if_many(COMPACTION_THRESHOLD, lambda recent_df: recent_df)
    target.add(batch_name, df)


def _cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each output file holds one sorted key range."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _write_increment(
    target: BatchedTable, batch_name: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Write a batch, clustering the initial load. Later ones are only sorted until compaction."""
    is_initial_load = target.is_empty()
    target.add(
        batch_name,
        (
            _cluster_by_keys(df, keys)
            if is_initial_load
            else df.sortWithinPartitions(*keys)
        ),
    )


class DeduplicatedTable:
    """A table that stores each record once, regardless of duplicate or late deliveries."""

    def __init__(
        self,
        lake: PlainLake,
        table: Table,
        record_id: str,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.batches = open_batched_table(lake, table)
        self._id, self._fold_after = record_id, fold_after

    def read(self) -> DataFrame:
        return self.batches.rows()

    def add(self, batch_name: str, batch_df: DataFrame) -> DataFrame:
        """Insert and return the new records. Records with the same ID must be identical."""
        if not self.batches.has(batch_name):
            self.batches.fold_if_many(
                self._fold_after, lambda df: _cluster_by_keys(df, [self._id])
            )
            _write_increment(
                self.batches, batch_name, self._unseen(batch_df), [self._id]
            )
        return self.batches.batch_rows(batch_name)

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        deduped_df = batch_df.dropDuplicates([self._id])
        if self.batches.is_empty():
            return deduped_df
        existing_df = filter_by_key_ranges(
            self.read(), self._id, batch_df.select(self._id)
        )
        return deduped_df.join(existing_df.select(self._id), self._id, "left_anti")


class UpsertTable:
    """A table of the latest row per key, the greatest by ``order_by``. Null keys compare equal.

    A batch writes only inserted and updated rows, each with its previous version in ``replaced``
    and the batch name in ``merged_in``.
    """

    def __init__(
        self,
        lake: PlainLake,
        table: Table,
        keys: Sequence[str],
        order_by: Sequence[str],
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        storage_schema = columns(table.schema, replaced=table.schema, merged_in=STRING)
        self.batches = open_batched_table(lake, table, storage_schema)
        self._table = table
        self._keys = keys
        self._order = order_by
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        return self.read_with_origin().select(*self._table.schema.names)

    def read_with_origin(self) -> DataFrame:
        """Read the table, including the ``merged_in`` and ``replaced`` lineage columns.

        The oldest folder has one row per key, so only keys upserted since then need deduplication.
        """
        paths = self.batches.live_paths()
        base_df = self.batches.read_folders(paths[-1:])
        if len(paths) <= 1:
            return base_df
        upserts_df = self.batches.read_folders(paths[:-1])
        key_filter = AffectedKeyFilter(upserts_df, self._keys)
        affected_df = union_all([upserts_df, key_filter.affected(base_df, self._keys)])
        unaffected_df = key_filter.unaffected(base_df, self._keys)
        return union_all(
            [unaffected_df, dedup_latest(affected_df, self._keys, self._order)]
        )

    def fold(self) -> None:
        """Compact the table to one row per key, so that reading it needs no shuffle."""
        paths = self.batches.live_paths()
        self.batches.rewrite(self._folded(self.batches.read_folders(paths)), paths)

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Upsert rows, ignoring any that are not newer than the stored row with the same key."""
        if self.batches.has(batch_name):
            return
        self.batches.fold_if_many(self._fold_after, self._folded)
        upserts_df = self._winners(
            conform_to_schema(df, self._table.schema, str(self._table))
        )
        _write_increment(
            self.batches,
            batch_name,
            upserts_df.withColumn("merged_in", F.lit(batch_name)),
            self._keys,
        )

    def changes(self, batch_name: str) -> DataFrame:
        """Return a batch's change feed: ``weight`` is 1 for upserted rows, -1 for replaced rows."""
        change_pair = F.array(
            F.struct(
                F.struct(*self._table.schema.names).alias("row"),
                F.lit(1).alias("weight"),
            ),
            F.struct(F.col("replaced").alias("row"), F.lit(-1).alias("weight")),
        )
        changes_df = self.batches.batch_rows(batch_name).select(F.inline(change_pair))
        return changes_df.where(F.isnotnull("row")).select("row.*", "weight")

    def _folded(self, df: DataFrame) -> DataFrame:
        return _cluster_by_keys(dedup_latest(df, self._keys, self._order), self._keys)

    def _winners(self, df: DataFrame) -> DataFrame:
        if self.batches.is_empty():
            return dedup_latest(df, self._keys, self._order).withColumn(
                "replaced", F.lit(None)
            )

        key_filter = AffectedKeyFilter(df, self._keys)
        existing_df = key_filter.look_up(self.batches.rows(), self._keys).select(
            *df.columns
        )

        # One aggregation finds each key's latest new and stored row, and reduces hot keys map-side.
        def latest_row(condition: Column) -> Column:
            return F.max_by(
                F.struct(*df.columns), F.when(condition, F.struct(*self._order))
            )

        def sort_key(struct_col: str) -> Column:
            return F.struct(*(F.col(struct_col)[name] for name in self._order))

        return (
            df.withColumn("_is_new", F.lit(True))
            .unionByName(existing_df.withColumn("_is_new", F.lit(False)))
            .groupBy(hash_prefixed_keys(*self._keys))
            .agg(
                latest_row(F.col("_is_new")).alias("new"),
                latest_row(~F.col("_is_new")).alias("replaced"),
            )
            .where(
                F.isnotnull("new")
                & (F.isnull("replaced") | (sort_key("new") > sort_key("replaced")))
            )
            .select("new.*", "replaced")
        )


class TotalsTable:
    """Running totals per key, which each batch updates with positive or negative deltas.

    A key whose ``size`` column sums to 0 is an empty group and is excluded from reads.
    """

    def __init__(
        self,
        lake: PlainLake,
        table: Table,
        keys: Sequence[str],
        size: str,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.batches = open_batched_table(lake, table)
        self._keys, self._size = keys, size
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        return self._summed(self.batches.rows())

    def read_touched_by(self, batch_name: str) -> DataFrame:
        """Return the current totals for the keys a batch updated. May include other keys."""
        key_filter = AffectedKeyFilter(self.batches.batch_rows(batch_name), self._keys)
        return self._summed(key_filter.look_up(self.batches.rows(), self._keys))

    def adjust(self, batch_name: str, deltas_df: DataFrame) -> None:
        if not self.batches.has(batch_name):
            self.batches.fold_if_many(self._fold_after, self._folded)
            _write_increment(self.batches, batch_name, deltas_df, self._keys)

    def _summed(self, df: DataFrame) -> DataFrame:
        return self._added_up(df).where(F.col(self._size) != 0)

    def _folded(self, df: DataFrame) -> DataFrame:
        """Compact deltas to one per key. A net delta may change an amount even if its size is 0."""
        net_deltas_df = self._added_up(df)
        nonzero_checks = (
            (
                ~is_zero(F.col(field.name))
                if field.dataType == TOTAL_SCHEMA
                else F.col(field.name) != 0
            )
            for field in df.drop(*self._keys).schema
        )
        return _cluster_by_keys(
            net_deltas_df.where(reduce(operator.or_, nonzero_checks)), self._keys
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            (add_totals if field.dataType == TOTAL_SCHEMA else F.sum)(field.name).alias(
                field.name
            )
            for field in df.drop(*self._keys).schema
        )
        return df.groupBy(*self._keys).agg(*sum_exprs)
