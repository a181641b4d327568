"""Replicate a versioned table's current rows from its change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.changelog import DELETE, INSERT
from smeltery.schemas import BIGINT, BOOLEAN, columns
from smeltery.tables.incremental import UpsertTable
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table


class LogReplica:
    """A replica of the rows with an insert event and no delete event, regardless of arrival order.

    A delete is stored as a tombstone, so it takes precedence even if its insert arrives later.
    """

    def __init__(self, lake: Lake, table: Table):
        self._data = table.schema.names
        schema = columns(columns(row_id=BIGINT, is_deleted=BOOLEAN), table.schema)
        self.rows = UpsertTable(
            lake, Table(table.layer, table.name, schema), ["row_id"], ["is_deleted"]
        )

    def apply(self, batch_name: str, changelog_df: DataFrame) -> None:
        is_insert = F.col("row_op") == INSERT
        upserts_df = changelog_df.where(F.col("row_op").isin(INSERT, DELETE)).select(
            "row_id",
            (~is_insert).alias("is_deleted"),
            *(F.when(is_insert, F.col(name)).alias(name) for name in self._data),
        )
        self.rows.merge(batch_name, upserts_df)

    def read(self) -> DataFrame:
        return self.rows.read().where(~F.col("is_deleted")).drop("is_deleted")
