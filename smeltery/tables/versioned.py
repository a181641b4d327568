"""Versioned tables with snapshot history, time travel and rollback."""

import logging
import time
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.times import from_micros
from smeltery.operators import changelog
from smeltery.operators.changelog import DELETE, INSERT, UnknownSnapshotError, Version
from smeltery.operators.combine import repeat_rows, union_all
from smeltery.schemas import LOG_ENTRY, columns, conform_to_schema
from smeltery.tables.batched import BatchedTable, ConcurrentWriteError
from smeltery.tables.plain import TableMetadata, PlainLake, Table, UnknownTableError

log = logging.getLogger(__name__)

# Catalog database for the change logs that back the views of versioned tables.
_LOG_LAYER = "history"


class Commit(NamedTuple):
    """The result of a commit. One that changes no rows creates no snapshot and has no ID."""

    snapshot_id: int | None
    added_rows: int
    deleted_rows: int


@dataclass(frozen=True)
class _HeadState:
    """State needed by the next commit, persisted with each write to avoid scanning the log."""

    writes: int = 0
    deletes: int = 0
    snapshot_id: int = 0
    newest_id: int | None = None
    parent_id: int | None = None
    row_id: int = 0
    micros: int = 0
    base_id: int | None = None
    base_micros: int | None = None


class VersionedTable:
    """A table stored as a change log. Each change is committed atomically as a single batch.

    A new table requires a schema; an existing table loads its schema from its metadata.
    """

    def __init__(self, lake: PlainLake, table: Table):
        metadata = lake.declaration(table)
        if metadata is None and table.schema is not None and not lake.is_foreign(table):
            metadata = TableMetadata.new(table, is_versioned=True)
            lake.declare(table, metadata)
            lake.files.make_folder(lake.location(metadata.folder))
        if metadata is None or not metadata.is_versioned:
            raise UnknownTableError(f"there is no versioned table {table}")
        self._lake, self._table = lake, table
        self.name = str(table)
        self.schema = StructType.fromDDL(metadata.definition)
        log_schema = columns(LOG_ENTRY, self.schema)
        self.batches = BatchedTable(
            lake.spark, lake.location(metadata.folder), log_schema
        )

    @classmethod
    def from_log(cls, lake: PlainLake, table: Table, log_df: DataFrame) -> Self:
        """Create a table by importing an existing change log."""
        schema = log_df.select(*changelog.data_columns(log_df)).schema
        versioned_table = cls(lake, replace(table, schema=schema))
        head = versioned_table._head()
        if head.writes:
            raise ValueError(f"{table} has a history already")
        versioned_table._store(log_df, head)
        return versioned_table

    def log(self) -> DataFrame:
        return self.batches.rows()

    def snapshots(self) -> DataFrame:
        return changelog.list_snapshots(self.log())

    def snapshot_before_last(self) -> int:
        """Return the previous snapshot's ID, the rollback target right after a bad commit."""
        if (parent_id := self._head().parent_id) is not None:
            return parent_id
        latest_snapshots = self.snapshots().take(2)
        if len(latest_snapshots) < 2:
            raise UnknownSnapshotError(f"{self.name} has no earlier snapshot")
        return latest_snapshots[1].snapshot_id

    def register(self) -> None:
        """Register the latest version as a catalog view, refreshed by this session's commits."""
        lake = self._lake
        log_table = Table(_LOG_LAYER, f"{self._table.layer}_{self._table.name}")
        name = lake.qualified_name(log_table)
        spark = lake.spark
        for layer in (log_table.layer, self._table.layer):
            lake.ensure_layer(layer)
        lake.unregister(log_table)
        layout = (
            f"({self.batches.schema.toDDL()}) USING parquet PARTITIONED BY (_batch INT)"
        )
        spark.sql(f"CREATE TABLE {name} {layout} LOCATION ?", [self.batches.location])
        for index, path in enumerate(self.batches.live_paths()):
            spark.sql(
                f"ALTER TABLE {name} ADD PARTITION (_batch = {index}) LOCATION ?",
                [path],
            )
        spark.sql(
            f"""
            CREATE OR REPLACE VIEW {lake.qualified_name(self._table)} AS
            SELECT * EXCEPT ({", ".join(LOG_ENTRY.names)}, _batch)
            FROM (SELECT * FROM {name} WHERE row_op = '{INSERT}')
            ANTI JOIN (SELECT row_id FROM {name} WHERE row_op = '{DELETE}') USING (row_id)"""
        )

    def last_commit_time(self) -> datetime:
        """Return the latest commit timestamp, which pins the current version for time travel."""
        return from_micros(self._head().micros)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table, with ``row_id``, as of a snapshot ID or timestamp (default: latest)."""
        return changelog.read_as_of(
            self.log(), self._readable(version), self._head().deletes
        )

    def append(self, df: DataFrame) -> Commit:
        return self._commit("append", self._inserts(df))

    def overwrite(self, df: DataFrame, condition: Column | None = None) -> Commit:
        """Overwrite all rows, or only those matching ``condition``, in a single commit."""
        if not self._head().writes:
            return self.append(df)
        replaced_df = self.read() if condition is None else self.read().where(condition)
        if replaced_df.isEmpty():
            return self.append(df)
        return self._commit(
            "overwrite", union_all([self._inserts(df), self._deletes(replaced_df)])
        )

    def delete_where(self, condition: Column) -> Commit:
        """Delete rows matching ``condition``. Rows where it evaluates to null are kept."""
        return self.delete_rows(self.read().where(condition))

    def delete_rows(self, df: DataFrame) -> Commit:
        """Delete the given rows, which must be a subset of those returned by ``read()``."""
        return self._commit("delete", self._deletes(df))

    def restore_rows(self, version: Version, condition: Column) -> Commit:
        """Append matching rows from an earlier version. Repeated calls insert duplicates."""
        return self.append(self.read(version).where(condition))

    def restore_missing_rows(self, version: Version, condition: Column) -> Commit:
        """Append only the missing copies of each matching row from an earlier version."""
        diff_df = changelog.diff_versions(self.log(), self._readable(version)).where(
            condition
        )
        missing_count = F.col("old_copies") - F.col("new_copies")
        return self.append(
            repeat_rows(diff_df.withColumn("_lost", missing_count), "_lost")
        )

    def rollback(self, version: Version) -> Commit:
        """Roll back to an earlier version with one overwrite commit containing only the diff."""
        target_version = self._readable(version)
        delete_count = self._head().deletes
        df = changelog.read_two_versions(
            self.log(), target_version, deletes=delete_count
        )
        row_op = F.when(F.col("in_old"), INSERT).otherwise(DELETE)
        changes_df = df.where(F.col("in_old") != F.col("in_new")).withColumn(
            "row_op", row_op
        )
        return self._commit("overwrite", changes_df)

    def expire_snapshots(self, cutoff: datetime) -> int | None:
        """Compact the commits up to ``cutoff`` into the latest of them and return its snapshot ID.

        Older versions become unreadable. Their files are listed by ``batches.obsolete_folders()``.
        """
        paths = self.batches.live_paths()
        head = self._head()
        log_df = self.log()
        base = changelog.get_snapshot_as_of(log_df, cutoff)
        if base is None or base.snapshot_id == head.base_id:
            return head.base_id
        is_after_base = F.col("committed_at") > from_micros(base.micros)
        head = replace(
            head,
            base_id=base.snapshot_id,
            base_micros=base.micros,
            deletes=log_df.where(is_after_base & (F.col("row_op") == DELETE)).count(),
            parent_id=None,
        )
        self.batches.rewrite(changelog.compact_log(log_df, base), paths, asdict(head))
        self._renew_view()
        return head.base_id

    def _head(self) -> _HeadState:
        return _HeadState(**self.batches.last_note())

    def _renew_view(self) -> None:
        if self._lake.spark.catalog.tableExists(self._lake.qualified_name(self._table)):
            self.register()

    def _readable(self, version: Version | None) -> Version | None:
        """Resolve a version for lookup in the log, rejecting timestamps that have expired."""
        head = self._head()
        if version is None or head.base_id is None:
            return version
        base_time = from_micros(head.base_micros)
        if isinstance(version, datetime) and version.astimezone(UTC) < base_time:
            raise UnknownSnapshotError(
                f"{self.name} has expired its versions before {base_time}"
            )
        # An empty base snapshot has no log entries, so look it up by timestamp instead of ID.
        return base_time if version == head.base_id else version

    def _inserts(self, df: DataFrame) -> DataFrame:
        insert_columns = {"row_id": F.lit(None).cast("bigint"), "row_op": F.lit(INSERT)}
        return conform_to_schema(df, self.schema, self.name).withColumns(insert_columns)

    def _deletes(self, df: DataFrame) -> DataFrame:
        return df.select("row_id", *self.schema.names).withColumn(
            "row_op", F.lit(DELETE)
        )

    def _commit(self, operation: str, changes_df: DataFrame) -> Commit:
        head = self._head()
        # Generate row IDs in the task that writes them so they stay unique across task retries.
        new_id = F.monotonically_increasing_id() + (head.row_id + 1)
        log_columns = {
            "row_id": F.when(F.col("row_op") == INSERT, new_id).otherwise(
                F.col("row_id")
            ),
            "snapshot_id": F.lit(head.snapshot_id + 1),
            "committed_at": F.lit(
                from_micros(max(time.time_ns() // 1000, head.micros + 1))
            ),
            "operation": F.lit(operation),
        }
        commit = self._store(changes_df.withColumns(log_columns), head)
        log.info("%s on %s: %s", operation, self.name, commit)
        return commit

    def _store(self, entries_df: DataFrame, head: _HeadState) -> Commit:
        metrics = Observation()
        entries_df = entries_df.observe(
            metrics,
            F.max("snapshot_id").alias("snapshot_id"),
            F.max_by("snapshot_id", "committed_at").alias("newest_id"),
            F.max("row_id").alias("row_id"),
            F.max(F.unix_micros("committed_at")).alias("micros"),
            F.count_if(F.col("row_op") == INSERT).alias("added_rows"),
            F.count_if(F.col("row_op") == DELETE).alias("deleted_rows"),
        )

        def build_next_head() -> dict:
            delete_count = head.deletes + metrics.get["deleted_rows"]
            state = asdict(replace(head, writes=head.writes + 1, deletes=delete_count))
            for name in ("snapshot_id", "row_id", "micros"):
                state[name] = max(state[name], metrics.get[name] or 0)
            if metrics.get["newest_id"] is not None:
                state |= {
                    "newest_id": metrics.get["newest_id"],
                    "parent_id": head.newest_id,
                }
            return state

        if not self.batches.add(
            f"write-{head.writes + 1}", entries_df, note=build_next_head
        ):
            raise ConcurrentWriteError(f"another commit to {self.name} came first")
        self._renew_view()
        return Commit(*(metrics.get[name] for name in Commit._fields))
