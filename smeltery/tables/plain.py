"""Layers of plain Parquet tables, registered in the Spark catalog as ``<layer>.<table>``."""

import json
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.files import HadoopFileSystem
from smeltery.schemas import STRING, columns, conform_to_schema
from smeltery.session import (
    apply_defaults,
    materialize,
    new_scratch_path,
    generate_unique_name,
)

DATA_LAYERS = ("bronze", "silver", "gold")
LAYERS = (*DATA_LAYERS, "audit")


class UnknownTableError(LookupError):
    """Raised when the requested table does not exist."""


@dataclass(frozen=True)
class Table:
    """A table's name and layout. If omitted, the schema is inferred when the table is replaced.

    Set ``sort_by`` for unordered input. Rows are then clustered by partition and sorted by that
    column before writing, so filters on it can skip most of each file.
    """

    layer: str
    name: str
    schema: StructType | None = None
    partition_by: str | None = None
    sort_by: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata, persisted because the session catalog does not outlive the session.

    ``folder`` is relative to the lake root.
    """

    definition: str
    folder: str
    partition_by: str | None = None
    is_versioned: bool = False

    @classmethod
    def new(cls, table: Table, is_versioned: bool = False) -> Self:
        """Create metadata for the table that points to a new, unique data directory."""
        folder = f"{table.layer}/{table.name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{generate_unique_name()}"
        return cls(
            columns(table.schema).toDDL(), folder, table.partition_by, is_versioned
        )


class PlainLake:
    """A data lake under ``root``, with one database and directory per layer.

    ``prefix`` is prepended to database names so multiple lakes can share a catalog. Each table
    assumes a single writer at a time. An externally written directory can be read as a table,
    but must be adopted before it can be overwritten.
    """

    creates_managed_tables = False

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if set(root) & set("*?[]{}"):
            raise ValueError(f"Spark would read {root} as a pattern, not as one folder")
        apply_defaults(spark)
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.prefix = prefix
        self._known_layers = set()
        self._in_catalog: dict[str, TableMetadata] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch space."""
        return cls(
            spark, new_scratch_path(spark, "lake"), f"scratch_{generate_unique_name()}_"
        )

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def database_location(self, layer: str) -> str:
        """Return the default location for tables created in a layer."""
        return self.location(layer)

    def qualified_name(self, table: Table) -> str:
        return f"`{self.database(table.layer)}`.`{table.name}`"

    def location(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's database if missing. Raise if it exists outside the layer's path."""
        if layer in self._known_layers:
            return
        database = self.database(layer)
        location = self.database_location(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION ?", [location]
        )
        actual_location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if not f"{actual_location}/".startswith(self.location(layer, "")):
            raise ValueError(
                f"database {database} lies at {actual_location}; choose another prefix"
            )
        self._known_layers.add(layer)

    def ensure(self, *tables: Table) -> None:
        """Create missing tables from their schemas and sync existing ones to the catalog."""
        for table in tables:
            self._register(table, self.declaration(table) or self._start(table))

    def declaration(self, table: Table) -> TableMetadata | None:
        """Return the table's latest metadata, or None if it was dropped or never declared."""
        metadata_paths = self._notes(table)
        payload = (
            json.loads(self.files.read_text(metadata_paths[-1]))
            if metadata_paths
            else None
        )
        return payload and TableMetadata(**payload)

    def declare(self, table: Table, metadata: TableMetadata | None) -> None:
        """Atomically commit new table metadata. Passing None marks the table as dropped."""
        path = self.location(
            table.layer, "_declared", table.name, f"{len(self._notes(table)):08d}"
        )
        self.files.write_text(path, json.dumps(metadata and asdict(metadata)))

    def adopt(self, table: Table) -> None:
        """Take ownership of an externally written directory so the table can be overwritten."""
        if self.is_foreign(table):
            self.declare(table, self._as_found(table))

    def is_foreign(self, table: Table) -> bool:
        folder = self.location(table.layer, table.name)
        return not self._notes(table) and bool(self.files.names(folder))

    def tables(self, layer: str) -> list[Table]:
        """List the tables stored in a layer, including those not yet in the session catalog."""
        names = self.files.names(self.location(layer))
        candidates = (Table(layer, name) for name in names if name.isidentifier())
        return [
            table
            for table in candidates
            if self.declaration(table) or self.is_foreign(table)
        ]

    def obsolete_folders(self, table: Table) -> list[str]:
        """List the paths orphaned by a refresh or drop. Deleting them is up to the table owner."""
        if not self._notes(table):
            return []
        # A renamed table still stores its data under the directory of its old name.
        layer_metadata = (self.declaration(other) for other in self.tables(table.layer))
        in_use = {m.folder for m in layer_metadata if m}
        table_dir = f"{table.layer}/{table.name}"
        folders = (
            f"{table_dir}/{name}" for name in self.files.names(self.location(table_dir))
        )
        return [
            self.location(folder)
            for folder in folders
            if in_use.isdisjoint({folder, table_dir})
        ]

    def read(self, table: Table) -> DataFrame:
        self.ensure(table)
        return self.spark.table(self.qualified_name(table))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a declared table. Not idempotent: a retry inserts duplicates."""
        self._insert("INTO", table, self._laid_out(table, rows))

    def refresh(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a declared table, preserving its schema, and return the refreshed table.

        The rows, which may be read from the table itself, are written to a new directory. The
        metadata is updated only after the write, so a failed refresh leaves the old data readable.
        """
        self._refuse_foreign(table)
        if not self._notes(table):
            # Claim the directory so files from a failed first write don't look like external data.
            self.declare(table, None)
        metadata = TableMetadata.new(table)
        writer = self._laid_out(table, rows).write
        writer.parquet(self.location(metadata.folder), partitionBy=table.partition_by)
        self.declare(table, metadata)
        self._register(table, metadata)
        return self.spark.table(self.qualified_name(table))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace a table with a plain one using the schema of ``rows``. As safe as ``refresh``."""
        return PlainLake.refresh(
            self, Table(table.layer, table.name, columns(rows.schema)), rows
        )

    def drop(self, table: Table) -> None:
        """Drop a table without deleting its files, which ``obsolete_folders`` then lists."""
        self.declare(table, None)
        self.unregister(table)

    def unregister(self, table: Table) -> None:
        """Remove a table or view from the catalog."""
        name = self.qualified_name(table)
        self._in_catalog.pop(str(table), None)
        if self.spark.catalog.tableExists(name):
            table_type = self.spark.catalog.getTable(name).tableType
            if table_type == "MANAGED" and not self.creates_managed_tables:
                raise FileExistsError(
                    f"Spark manages {name}, and would delete its files with it"
                )
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def list_anew(self, table: Table) -> None:
        """Refresh the catalog to pick up files and partitions added by another session."""
        self.ensure(table)
        self.spark.catalog.refreshTable(self.qualified_name(table))
        if self._in_catalog[str(table)].partition_by:
            self.spark.catalog.recoverPartitions(self.qualified_name(table))

    def described(self, table: Table) -> dict:
        """Return the table's ``DESCRIBE EXTENDED`` output, or an empty dict if not registered."""
        name = self.qualified_name(table)
        if not self.spark.catalog.tableExists(name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def put_partition(self, table: Table, value: str, rows: DataFrame) -> None:
        """Overwrite a single partition with ``rows``. Unlike an append, this is idempotent."""
        schema = StructType(
            [field for field in table.schema if field.name != table.partition_by]
        )
        clause = f"PARTITION (`{table.partition_by}` = :value)"
        self._insert(
            "OVERWRITE",
            table,
            conform_to_schema(rows, schema, str(table)),
            clause,
            value=value,
        )

    def replace_partitions(
        self, table: Table, partitions_df: DataFrame, rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be read from the table itself.

        ``partitions_df`` holds the partition values in a single column. Dynamic partition overwrite
        handles partitions that receive rows; only those left empty need a separate statement.
        """
        rows = materialize(rows, table.name)
        dynamic_overwrite = "WITH ('partitionOverwriteMode' = 'dynamic')"
        self._insert("OVERWRITE", table, self._laid_out(table, rows), dynamic_overwrite)
        written_df = rows.select(table.partition_by).distinct()
        for (value,) in partitions_df.join(
            written_df, table.partition_by, "left_anti"
        ).toLocalIterator():
            self.put_partition(table, value, rows.limit(0))

    def _insert(
        self, mode: str, table: Table, rows: DataFrame, clause: str = "", **params
    ) -> None:
        if mode == "OVERWRITE":
            self._refuse_foreign(table)
        self.ensure(table)
        statement = f"INSERT {mode} {self.qualified_name(table)} {clause} BY NAME TABLE {{rows}}"
        self.spark.sql(statement, params, rows=rows)

    def _laid_out(self, table: Table, rows: DataFrame) -> DataFrame:
        rows = conform_to_schema(rows, table.schema, str(table))
        if table.sort_by is None:
            return rows
        # Rebalancing yields one file per small partition and splits large partitions across tasks.
        rebalanced_df = rows.hint("rebalance", table.partition_by)
        return rebalanced_df.sortWithinPartitions(table.partition_by, table.sort_by)

    def _refuse_foreign(self, table: Table) -> None:
        if self.is_foreign(table):
            raise FileExistsError(
                f"{table} holds files from elsewhere; adopt or move them"
            )

    def _start(self, table: Table) -> TableMetadata:
        if self.is_foreign(table):
            return self._as_found(table)
        if table.schema is None:
            raise UnknownTableError(f"{table} has neither files nor a declared schema")
        metadata = TableMetadata.new(table)
        self.declare(table, metadata)
        self.files.make_folder(self.location(metadata.folder))
        return metadata

    def _as_found(self, table: Table) -> TableMetadata:
        folder = f"{table.layer}/{table.name}"
        names = self.files.names(self.location(folder))
        key = next((name.partition("=")[0] for name in names if "=" in name), None)
        reader = self.spark.read.option("recursiveFileLookup", "true")
        schema = reader.parquet(self.location(folder)).schema
        return TableMetadata(
            (schema.add(key, STRING) if key else schema).toDDL(), folder, key
        )

    def _register(self, table: Table, metadata: TableMetadata) -> None:
        """Register the table in the catalog at the location given by its metadata."""
        name = self.qualified_name(table)
        location = self.location(metadata.folder)
        cached_metadata = self._in_catalog.get(str(table))
        key = metadata.partition_by
        if cached_metadata == metadata:
            return
        self.ensure_layer(table.layer)
        if (
            cached_metadata
            or unquote(self.described(table).get("location", "")) != location
        ):
            self.unregister(table)
            layout = (
                f"USING parquet PARTITIONED BY (`{key}`)" if key else "USING parquet"
            )
            definition = f"{name} ({metadata.definition}) {layout}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {definition} LOCATION ?", [location]
            )
            if key and self.files.names(location):
                self.spark.catalog.recoverPartitions(name)
        self._in_catalog[str(table)] = metadata

    def _notes(self, table: Table) -> list[str]:
        """List the table's metadata files, oldest first. These files are immutable."""
        folder = self.location(table.layer, "_declared", table.name)
        return [
            f"{folder}/{name}" for name in self.files.names(folder) if name.isdigit()
        ]
