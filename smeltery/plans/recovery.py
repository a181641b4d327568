"""Detect and recover from accidental deletes on a versioned table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import money_sum, money_total
from smeltery.operators.changelog import (
    DELETE,
    INSERT,
    data_columns,
    rows_added_by,
    table_history,
)
from smeltery.session import create_literal_df
from smeltery.tables.versioned import Commit, VersionedTable

_TOTALS_SCHEMA = "step int, order_count bigint, total_amount double"


class RecoveryError(Exception):
    """Raised when a table's row count does not match its commit history."""


def compute_step_totals(
    df: DataFrame, label: int | str, amount: Column | str = "amount"
) -> DataFrame:
    """Return a single row with ``step`` (the label), ``order_count`` and ``total_amount``."""
    return df.agg(
        F.lit(label).alias("step"),
        F.count("*").alias("order_count"),
        money_sum(amount).alias("total_amount"),
    )


def find_delete_incidents(changelog: DataFrame, amount: str = "amount") -> DataFrame:
    """Return each commit that deleted rows, with its restore snapshot and unrecovered totals.

    Restored rows get new IDs, so rows are matched on their data columns, counting duplicates.
    A missing copy is attributed to a commit only if it was never restored after that commit.
    A row that was deleted, restored and deleted again counts once, against the last delete.
    """
    data_cols = data_columns(changelog)
    changes = changelog.groupBy("snapshot_id", "committed_at", *data_cols).agg(
        F.count_if(F.col("row_op") == INSERT).alias("_added"),
        F.count_if(F.col("row_op") == DELETE).alias("_deleted"),
    )
    # Each window partition has at most one row per commit.
    window = Window.partitionBy(*data_cols)
    net_change = F.col("_added") - F.col("_deleted")
    running_count = F.sum(net_change).over(window.orderBy("committed_at"))
    max_since = F.max("_copies").over(window.orderBy(F.desc("committed_at")))
    delete_totals = (
        changes.withColumn("_copies", running_count)
        .withColumn(
            "_missing", F.greatest(F.col("_copies") - net_change - max_since, F.lit(0))
        )
        .where(F.col("_deleted") > 0)
        .groupBy("snapshot_id")
        .agg(
            money_total(amount, F.col("_deleted")).alias("deleted_amount"),
            F.sum("_missing").alias("missing_rows"),
            money_total(amount, F.col("_missing")).alias("missing_amount"),
        )
    )
    rows_before = F.col("total_rows") + F.col("deleted_rows") - F.col("added_rows")
    commits = table_history(changelog).select(
        "snapshot_id",
        "committed_at",
        F.col("parent_id").alias("healthy_snapshot_id"),
        rows_before.alias("rows_before"),
        "deleted_rows",
    )
    return commits.join(delete_totals, "snapshot_id")


@dataclass(frozen=True)
class RecoveryDrill:
    """Result of a delete-and-restore drill.

    ``report`` holds the table's totals at four steps: before the delete, after the delete, from a
    time travel read of the pre-delete snapshot, and after the restore.
    """

    delete: Commit
    restore: Commit
    report: DataFrame
    restored_rows: DataFrame


def run_recovery_drill(
    table: VersionedTable, condition: Column, amount: Column | str = "amount"
) -> RecoveryDrill:
    """Delete the matching rows, then restore them by appending from the previous snapshot.

    The row count is validated after each step, and a mismatch raises ``RecoveryError``.
    """
    step_totals = []

    def record_totals(
        version: int | None = None, expected_count: int | None = None
    ) -> int:
        totals = compute_step_totals(
            table.read(version), len(step_totals) + 1, amount
        ).first()
        step_totals.append(totals)
        if expected_count not in (None, totals.order_count):
            raise RecoveryError(
                f"{table.name} should have {expected_count} rows at {totals}"
            )
        return totals.order_count

    baseline_count = record_totals()
    delete = table.delete_where(condition)
    record_totals(expected_count=baseline_count - delete.deleted_rows)

    # A delete that matches no rows creates no snapshot, so there is nothing to restore.
    baseline_snapshot_id = table.snapshot_before_last() if delete.deleted_rows else None
    record_totals(baseline_snapshot_id, baseline_count)
    restore = (
        table.restore_rows(baseline_snapshot_id, condition)
        if delete.deleted_rows
        else delete
    )
    record_totals(expected_count=baseline_count)

    changelog = table.log()
    report = create_literal_df(changelog.sparkSession, step_totals, _TOTALS_SCHEMA)
    return RecoveryDrill(
        delete, restore, report, rows_added_by(changelog, restore.snapshot_id)
    )
