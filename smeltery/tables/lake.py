"""The lake used by the jobs, with versioned tables in bronze and plain tables in other layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.tables.plain import PlainLake, Table
from smeltery.tables.versioned import VersionedTable


class Lake(PlainLake):
    """A lake in which every write to bronze is a commit, so any load or delete can be rolled back.

    Only bronze needs versioning, as the other layers are rebuilt from it. Whether a table is
    versioned is fixed at creation.
    """

    def ensure(self, *tables: Table) -> None:
        for table in tables:
            self.ensure_layer(table.layer)
            if not self.history(table):
                super().ensure(table)

    def history(self, table: Table) -> VersionedTable | None:
        """Return the versioned table, or None if plain. New bronze tables are created versioned."""
        if declaration := self.declaration(table):
            is_versioned = declaration.is_versioned
        else:
            is_versioned = (
                table.layer == "bronze" and table.schema and not self.is_foreign(table)
            )
        return VersionedTable(self, table) if is_versioned else None

    def read(self, table: Table) -> DataFrame:
        if versioned := self.history(table):
            return versioned.read().drop("row_id")
        return super().read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        if versioned := self.history(table):
            versioned.append(rows)
        else:
            super().append(table, rows)

    def refresh(self, table: Table, rows: DataFrame) -> DataFrame:
        if versioned := self.history(table):
            versioned.overwrite(rows)
            return versioned.read().drop("row_id")
        return super().refresh(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        if self.declaration(table) and self.history(table):
            raise ValueError(
                f"replacing {table} would end its history; refresh or drop it"
            )
        return super().replace(table, rows)

    def put_partition(
        self, table: Table, partition_value: str, rows: DataFrame
    ) -> None:
        if versioned := self.history(table):
            rows = rows.withColumn(table.partition_by, F.lit(partition_value))
            versioned.overwrite(rows, F.col(table.partition_by) == partition_value)
        else:
            super().put_partition(table, partition_value, rows)
