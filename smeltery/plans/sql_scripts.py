"""Run user SQL scripts against the lake's layers.

Scripts use Spark's ANSI dialect and UTC, and refer to tables as ``layer.table``. Spark parses and
resolves every statement. Only operations it lacks for Parquet are delegated to the table API:

* time travel: ``layer.table FOR VERSION AS OF 3`` or ``FOR TIMESTAMP AS OF '2026-06-30'``;
* metadata: ``layer."table$snapshots"``, ``layer."table$history"`` and ``layer."table$files"``;
* ``DELETE FROM`` on any lake table, and ``INSERT`` and ``DROP TABLE`` on a versioned table.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.times import from_micros
from smeltery.operators.changelog import Version, table_history
from smeltery.plans.statements import (
    TableReference,
    Statement,
    split_at_where,
    split_statements,
)
from smeltery.session import new_scratch_path, create_literal_df, generate_unique_name
from smeltery.tables.lake import Lake
from smeltery.tables.maintenance import get_data_file_stats
from smeltery.tables.plain import LAYERS, TableMetadata, PlainLake, Table
from smeltery.tables.versioned import Commit, VersionedTable

log = logging.getLogger(__name__)

SQL_DIALECT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.default": "parquet",
}
_COMMIT_SCHEMA = "snapshot_id bigint, added_rows bigint, deleted_rows bigint"


class _ScriptLake(Lake):
    """A lake for scripts, in an isolated session whose catalog uses unprefixed layer names."""

    creates_managed_tables = True

    def __init__(self, lake: PlainLake):
        sc = lake.spark.sparkContext
        jvm_session_class = lake.spark._jvm.org.apache.spark.sql.classic.SparkSession
        jvm_session = jvm_session_class(
            sc._jsc.sc(), lake.spark.conf.getAll | SQL_DIALECT_CONF
        )
        super().__init__(SparkSession(sc, jvm_session), lake.root)

    def database_location(self, layer: str) -> str:
        """Return a unique directory path so that leftover files cannot block table creation."""
        return self.location(layer, "_scripts", generate_unique_name())


class ScriptRunner:
    """Runs SQL on a lake. ``views`` defines extra ``layer.table`` names that scripts can read."""

    def __init__(
        self,
        lake: PlainLake,
        views: Mapping[str, Callable[[Lake], DataFrame]] | None = None,
    ):
        self._owner = lake
        self._lake = _ScriptLake(lake)
        self._views = views or {}
        self._spark = self._lake.spark
        for layer in LAYERS:
            self._lake.ensure_layer(layer)
            for table in self._lake.tables(layer):
                self._lake.ensure(table)
                if versioned := self._lake.history(table):
                    versioned.register()

    def run(self, script: str) -> Iterator[DataFrame]:
        """Yield each statement's result. Statements run lazily as the iterator is consumed."""
        return map(self.execute, split_statements(script))

    def execute(self, sql: str) -> DataFrame:
        """Run one statement. A failed or rejected statement leaves all tables unchanged."""
        with ExitStack() as cleanup:
            statement = self._with_history_as_views(sql, cleanup)
            table = statement.target and self._table(statement.target)
            versioned = table and self._lake.history(table)
            if statement.kind == "DeleteFromTable" and table:
                return self._as_result(self._delete(statement, table, cleanup))
            if statement.kind == "InsertIntoStatement" and versioned:
                return self._as_result(
                    self._insert(statement, table, versioned, cleanup)
                )
            if statement.overwrites and table:
                raise ValueError(
                    f"a failed overwrite would empty {table}; use DELETE and INSERT"
                )
            if statement.kind == "DropTable" and versioned:
                self._lake.drop(table)
                return self._spark.range(0).select()
            result = self._spark.sql(statement.text)
        if statement.kind.startswith(("Create", "Drop", "Rename", "Add", "Set")):
            self._declare_changed_tables()
        elif table and table in self._lake.tables(table.layer):
            self._owner.list_anew(table)
        return result

    def _with_history_as_views(self, sql: str, cleanup: ExitStack) -> Statement:
        statement = Statement.parse(self._spark, sql)
        for table_ref in sorted(statement.sources, key=lambda source: -source.start):
            if (df := self._rows_beyond_catalog(table_ref)) is not None:
                prefix = sql[: table_ref.start]
                suffix = sql[table_ref.end :]
                if not (
                    table_ref.has_alias or prefix.upper().split()[-1].endswith("TABLE")
                ):
                    suffix = f" AS `{table_ref.name[-1]}`{suffix}"
                sql = f"{prefix} {_register_temp_view(df, cleanup)}{suffix}"
        return statement if sql == statement.text else Statement.parse(self._spark, sql)

    def _rows_beyond_catalog(self, table_ref: TableReference) -> DataFrame | None:
        if (table := self._table(table_ref)) is None:
            return None
        (name, _, suffix), version = table.name.partition("$"), self._version(table_ref)
        if not suffix and version is None:
            return (
                self._views[str(table)](self._lake)
                if str(table) in self._views
                else None
            )
        table = Table(table.layer, name)
        versioned = self._lake.history(table)
        if suffix == "files":
            return get_data_file_stats(
                versioned.log() if versioned else self._lake.read(table)
            )
        if versioned is None:
            raise ValueError(f"{table} is not a versioned table")
        if suffix == "snapshots":
            return versioned.snapshots()
        if suffix == "history":
            return table_history(versioned.log())
        if suffix:
            raise ValueError(
                f"{table} has $snapshots, $history and $files, but no ${suffix}"
            )
        return versioned.read(version).drop("row_id")

    def _delete(self, statement: Statement, table: Table, cleanup: ExitStack) -> Commit:
        versioned = self._lake.history(table)
        df = versioned.read() if versioned else self._lake.read(table)
        alias, condition = split_at_where(statement.text[statement.target.end :])
        alias = alias if statement.target.has_alias else f"AS `{table.name}`"
        query = f"SELECT * FROM {_register_temp_view(df, cleanup)} {alias}\nWHERE ({condition}\n)"
        if versioned:
            return versioned.delete_rows(self._spark.sql(query))
        if deleted_count := self._spark.sql(query).count():
            self._lake.adopt(table)
            layout = df.schema, self._lake.declaration(table).partition_by
            remaining_df = self._spark.sql(f"{query} IS NOT TRUE")
            self._lake.refresh(Table(table.layer, table.name, *layout), remaining_df)
            self._owner.ensure(table)
        return Commit(None, 0, deleted_count)

    def _insert(
        self,
        statement: Statement,
        table: Table,
        versioned: VersionedTable,
        cleanup: ExitStack,
    ) -> Commit:
        """Insert into a staging table so Spark binds and casts the values, then commit its rows."""
        staging = Table(table.layer, f"insert_{generate_unique_name()}")
        name = self._lake.qualified_name(staging)
        location = new_scratch_path(self._spark, "insert")
        self._spark.catalog.createTable(name, location, "parquet", versioned.schema)
        cleanup.callback(self._lake.unregister, staging)
        sql, target = statement.text, statement.target
        self._spark.sql(sql[: target.start] + name + sql[target.end :])
        commit_fn = versioned.overwrite if statement.overwrites else versioned.append
        return commit_fn(self._spark.table(name))

    def _declare_changed_tables(self) -> None:
        """Persist metadata changes so later sessions see created, altered and dropped tables."""
        for layer in LAYERS:
            rows = self._spark.sql(f"SHOW TABLES IN {layer}").collect()
            names = {row.tableName for row in rows} | {
                t.name for t in self._lake.tables(layer)
            }
            for table in (Table(layer, name) for name in names):
                table_info = self._lake.described(table)
                if not table_info and table in self._lake.tables(layer):
                    self._lake.drop(table)
                    self._owner.unregister(table)
                elif "location" in table_info and not self._lake.is_foreign(table):
                    self._declare(table, table_info)

    def _declare(self, table: Table, table_info: dict) -> None:
        _, in_lake, relative_path = unquote(table_info["location"]).partition(
            f"{self._lake.root}/"
        )
        partition_col, *extra_partition_cols = table_info.get("partition_columns") or [
            None
        ]
        if (
            not in_lake
            or extra_partition_cols
            or table_info["provider"].lower() != "parquet"
        ):
            log.warning(
                "%s lasts only for this run, as the lake cannot note its layout", table
            )
            return
        schema = self._spark.table(self._lake.qualified_name(table)).schema
        metadata = TableMetadata(schema.toDDL(), relative_path, partition_col)
        if metadata != self._lake.declaration(table):
            self._lake.files.make_folder(self._lake.location(table.layer, table.name))
            self._lake.declare(table, metadata)
            self._owner.ensure(table)

    def _table(self, table_ref: TableReference) -> Table | None:
        """Resolve a reference to a lake table, or return ``None`` if it is outside the layers."""
        *namespace, name = (part.lower() for part in table_ref.name)
        *catalog, layer = namespace or [self._spark.catalog.currentDatabase()]
        is_lake_table = layer in LAYERS and catalog in ([], ["spark_catalog"])
        return Table(layer, name) if is_lake_table else None

    def _version(self, table_ref: TableReference) -> Version | None:
        if table_ref.time is None:
            return None if table_ref.snapshot is None else int(table_ref.snapshot)
        micros_df = self._spark.sql(
            f"VALUES (unix_micros(CAST({table_ref.time} AS TIMESTAMP)))"
        )
        return from_micros(micros_df.first()[0])

    def _as_result(self, commit: Commit) -> DataFrame:
        return create_literal_df(self._spark, [commit], _COMMIT_SCHEMA)


def _register_temp_view(df: DataFrame, cleanup: ExitStack) -> str:
    """Register a temp view that is dropped when ``cleanup`` closes, and return its name."""
    name = f"view_{generate_unique_name()}"
    df.createTempView(name)
    cleanup.callback(df.sparkSession.catalog.dropTempView, name)
    return name
