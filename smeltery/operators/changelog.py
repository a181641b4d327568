"""Time travel and history queries over a table's change log.

The log has one entry per inserted or deleted row: the ``schemas.LOG_ENTRY`` columns followed by the
row's data, which is also recorded for deletes. Each snapshot corresponds to one commit. Snapshots
are ordered by ``committed_at``; their ids are not ordered.

Reading a version joins inserts to deletes, using a broadcast join when there are few deletes.
Callers can pass an upper bound on the delete count as ``deletes`` to avoid counting them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from smeltery.functions.money import add_totals, exact_total, round_total
from smeltery.operators.combine import broadcast_if_small
from smeltery.schemas import LOG_ENTRY

INSERT = "insert"
DELETE = "delete"

# A snapshot id, or a timestamp that resolves to the latest snapshot at or before it.
Version = int | datetime


class UnknownSnapshotError(LookupError):
    """Raised when the requested snapshot does not exist or has expired."""


def data_columns(log_df: DataFrame) -> list[str]:
    return [name for name in log_df.columns if name not in LOG_ENTRY.names]


def list_snapshots(log_df: DataFrame) -> DataFrame:
    """Return ``(snapshot_id, committed_at, operation)`` for every commit, newest first."""
    return (
        log_df.select("snapshot_id", "committed_at", "operation")
        .distinct()
        .orderBy(F.desc("committed_at"), F.desc("snapshot_id"), F.desc("operation"))
    )


def table_history(log_df: DataFrame, amount_col: str | None = None) -> DataFrame:
    """Return each commit with its parent id and its added, deleted and total row counts.

    If ``amount_col`` is given, add its table-wide sum after each commit as ``total_amount``.
    """
    is_insert = F.col("row_op") == INSERT
    is_delete = F.col("row_op") == DELETE
    amount = F.col(amount_col) if amount_col else F.lit(0)
    commits_df = log_df.groupBy("snapshot_id", "operation").agg(
        F.max("committed_at").alias("committed_at"),
        F.count_if(is_insert).alias("added_rows"),
        F.count_if(is_delete).alias("deleted_rows"),
        exact_total(amount, F.when(is_insert, 1).when(is_delete, -1)).alias("net"),
    )
    # max() on a string column requires a sort, so apply it only after pre-aggregating the log.
    commits_df = commits_df.groupBy("snapshot_id").agg(
        *(F.max(name).alias(name) for name in ("committed_at", "operation")),
        *(F.sum(name).alias(name) for name in ("added_rows", "deleted_rows")),
        add_totals("net").alias("net"),
    )
    # An unpartitioned window is safe here: there is one row per commit, regardless of table size.
    commit_window = Window.orderBy("committed_at", "snapshot_id")
    history_df = commits_df.select(
        "snapshot_id",
        F.lag("snapshot_id").over(commit_window).alias("parent_id"),
        "committed_at",
        "operation",
        "added_rows",
        "deleted_rows",
        F.sum(F.col("added_rows") - F.col("deleted_rows"))
        .over(commit_window)
        .alias("total_rows"),
        round_total(add_totals("net", commit_window)).alias("total_amount"),
    )
    return history_df if amount_col else history_df.drop("total_amount")


def commit_time(log_df: DataFrame, version: Version) -> Column:
    """Resolve a version to a timestamp literal. Raise ``UnknownSnapshotError`` for unknown ids."""
    if isinstance(version, datetime):
        return F.lit(version)
    entry = (
        log_df.where(F.col("snapshot_id") == version)
        .select(F.unix_micros("committed_at"))
        .first()
    )
    if entry is None:
        raise UnknownSnapshotError(f"snapshot {version} is unknown or has expired")
    return F.timestamp_micros(F.lit(entry[0]))


def read_as_of(
    log_df: DataFrame, version: Version | None = None, deletes: int | None = None
) -> DataFrame:
    """Return ``row_id`` and the data columns of rows live at ``version`` (default: latest)."""
    if version is not None:
        log_df = log_df.where(F.col("committed_at") <= commit_time(log_df, version))
    deleted_df = log_df.where(F.col("row_op") == DELETE).select("row_id")
    inserted_df = log_df.where(F.col("row_op") == INSERT).select(
        "row_id", *data_columns(log_df)
    )
    if deletes == 0:
        return inserted_df
    return inserted_df.join(
        broadcast_if_small(deleted_df, deletes), "row_id", "left_anti"
    )


def rows_added_by(log_df: DataFrame, snapshot_id: int) -> DataFrame:
    """Return the data columns of the rows inserted by the given commit."""
    is_added = (F.col("snapshot_id") == snapshot_id) & (F.col("row_op") == INSERT)
    return log_df.where(is_added).select(*data_columns(log_df))


def read_two_versions(
    log_df: DataFrame,
    old: Version,
    new: Version | None = None,
    deletes: int | None = None,
) -> DataFrame:
    """Read the rows live in either version in one pass, flagged ``in_old`` and ``in_new``."""
    deleted_df = log_df.where(F.col("row_op") == DELETE).select(
        "row_id", F.col("committed_at").alias("_deleted_at")
    )

    def is_live(version: Version | None) -> Column:
        never_deleted = F.isnull("_deleted_at")
        if version is None:
            return never_deleted
        as_of = commit_time(log_df, version)
        return (F.col("committed_at") <= as_of) & (
            never_deleted | (F.col("_deleted_at") > as_of)
        )

    return (
        log_df.where(F.col("row_op") == INSERT)
        .join(broadcast_if_small(deleted_df, deletes), "row_id", "left")
        .select(
            "row_id",
            *data_columns(log_df),
            is_live(old).alias("in_old"),
            is_live(new).alias("in_new"),
        )
        .where(F.col("in_old") | F.col("in_new"))
    )


def diff_versions(
    log_df: DataFrame, old: Version, new: Version | None = None
) -> DataFrame:
    """Return distinct rows, ignoring ``row_id``, whose ``old_copies`` and ``new_copies`` differ."""
    return (
        read_two_versions(log_df, old, new)
        .groupBy(*data_columns(log_df))
        .agg(
            F.count_if("in_old").alias("old_copies"),
            F.count_if("in_new").alias("new_copies"),
        )
        .where(F.col("old_copies") != F.col("new_copies"))
    )


def get_snapshot_as_of(log_df: DataFrame, as_of: datetime) -> Row | None:
    """Return the latest commit at or before ``as_of``, or ``None`` if there is none.

    The row contains ``snapshot_id``, ``micros`` and ``operation``.
    """
    return (
        list_snapshots(log_df.where(F.col("committed_at") <= as_of))
        .select(
            "snapshot_id", F.unix_micros("committed_at").alias("micros"), "operation"
        )
        .first()
    )


def compact_log(log_df: DataFrame, base_snapshot: Row) -> DataFrame:
    """Compact all commits up to ``base_snapshot`` (from ``get_snapshot_as_of``) into that snapshot.

    Rows deleted by that point are dropped. Reads of the base and later snapshots are unaffected.
    """
    base_time = F.timestamp_micros(F.lit(base_snapshot.micros))
    is_compacted = F.col("committed_at") <= base_time
    deleted_df = log_df.where(is_compacted & (F.col("row_op") == DELETE)).select(
        "row_id"
    )
    base_metadata = {
        "snapshot_id": F.lit(base_snapshot.snapshot_id),
        "committed_at": base_time,
        "operation": F.lit(base_snapshot.operation),
    }
    return log_df.join(
        broadcast_if_small(deleted_df), "row_id", "left_anti"
    ).withColumns(
        {
            name: F.when(is_compacted, value).otherwise(F.col(name))
            for name, value in base_metadata.items()
        }
    )
