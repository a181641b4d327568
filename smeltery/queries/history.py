"""Queries on versioned tables: snapshot history, time travel and data recovery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import midnight
from smeltery.operators import changelog
from smeltery.plans import orders
from smeltery.plans.recovery import (
    RecoveryDrill,
    find_delete_incidents,
    compute_step_totals,
    run_recovery_drill,
)
from smeltery.plans.runs import Run
from smeltery.queries import sql_parts as sql
from smeltery.reports.revenue import compare_categories, restate_kpis
from smeltery.session import repartition_to_cores
from smeltery.sources.inputs import read_input
from smeltery.tables.declared import BRONZE_ORDERS
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table
from smeltery.tables.versioned import VersionedTable

# The category affected by the delete incidents, and the timestamps used for time travel.
DELETED_CATEGORY = "Electronics"
START_OF_JUNE = midnight("2026-06-01")
END_OF_JUNE = midnight("2026-06-30")
START_OF_JULY = midnight("2026-07-01")
ROLLBACK_TARGET = midnight("2026-08-12")
BEFORE_LAST_INCIDENT = midnight("2026-09-25")

LATEST_SNAPSHOTS_LIMIT = 5


def _read_order_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "order_log")


def _create_versioned_table(spark: SparkSession, input_dir: str) -> VersionedTable:
    lake = Lake.scratch(spark)
    return VersionedTable.from_log(
        lake, Table("bronze", "orders"), _read_order_log(spark, input_dir)
    )


def _is_deleted_category() -> Column:
    return F.col("category") == DELETED_CATEGORY


def _run_drill(df: DataFrame, table_name: str) -> RecoveryDrill:
    table = VersionedTable(
        Lake.scratch(df.sparkSession), Table("bronze", table_name, df.schema)
    )
    table.append(repartition_to_cores(df))
    return run_recovery_drill(table, _is_deleted_category())


def all_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all snapshots in the order changelog, newest first."""
    return changelog.list_snapshots(_read_order_log(spark, input_dir))


ALL_SNAPSHOTS_SQL = """
    SELECT DISTINCT snapshot_id, committed_at, operation FROM order_log
    ORDER BY committed_at DESC, snapshot_id DESC, operation DESC"""


def latest_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the five most recent snapshots, to help find the last known good one."""
    return all_snapshots(spark, input_dir).limit(LATEST_SNAPSHOTS_LIMIT)


LATEST_SNAPSHOTS_SQL = f"{ALL_SNAPSHOTS_SQL} LIMIT {LATEST_SNAPSHOTS_LIMIT}"


def table_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each commit with its parent, row changes, and resulting row count and total amount."""
    return changelog.table_history(_read_order_log(spark, input_dir), "amount")


TABLE_HISTORY_SQL = f"""
    SELECT snapshot_id, lag(snapshot_id) OVER so_far AS parent_id, committed_at, operation,
        added_rows, deleted_rows,
        CAST(sum(added_rows - deleted_rows) OVER so_far AS BIGINT) AS total_rows,
        coalesce({sql.round_to_cents("sum(net) OVER so_far")}, 0) AS total_amount
    FROM (
        SELECT snapshot_id, max(committed_at) AS committed_at, max(operation) AS operation,
            count(*) FILTER (row_op = 'insert') AS added_rows,
            count(*) FILTER (row_op = 'delete') AS deleted_rows,
            {sql.exact_sum("if(row_op = 'insert', amount, -amount)")} AS net
        FROM order_log GROUP BY snapshot_id)
    WINDOW so_far AS (ORDER BY committed_at, snapshot_id)"""


def read_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the orders table as of the end of June."""
    return changelog.read_as_of(_read_order_log(spark, input_dir), END_OF_JUNE)


READ_AS_OF_SQL = f"FROM {sql.rows_as_of(END_OF_JUNE)}"


def current_table_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the table's current row count and total amount as a pre-recovery baseline."""
    return compute_step_totals(
        changelog.read_as_of(_read_order_log(spark, input_dir)), "current"
    )


CURRENT_TABLE_TOTALS_SQL = f"""
    SELECT 'current' AS step, count(*) AS order_count, {sql.money_sum("amount")} AS total_amount
    FROM {sql.rows_as_of()}"""


def delete_where(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delete cancelled orders placed before July in one commit, and read the new version."""
    table = _create_versioned_table(spark, input_dir)
    is_before_cutoff = F.col("order_timestamp") < START_OF_JULY
    table.delete_where((F.col("status") == "CANCELLED") & is_before_cutoff)
    return table.read()


DELETE_WHERE_SQL = f"""
    FROM {sql.rows_as_of()}
    WHERE (status = 'CANCELLED' AND order_timestamp < {sql.timestamp_literal(START_OF_JULY)})
        IS NOT TRUE"""


def restore_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append the deleted category's rows from before the last incident, and read the new version.

    This duplicates rows that were already restored; use ``restore_missing_rows`` to avoid that.
    """
    table = _create_versioned_table(spark, input_dir)
    table.restore_rows(BEFORE_LAST_INCIDENT, _is_deleted_category())
    return table.read().drop("row_id")


_DELETED_ROWS = f"""
    SELECT {sql.ORDER_COLUMNS} FROM {sql.rows_as_of(BEFORE_LAST_INCIDENT)}
    WHERE category = '{DELETED_CATEGORY}'"""
RESTORE_ROWS_SQL = (
    f"{_DELETED_ROWS} UNION ALL SELECT {sql.ORDER_COLUMNS} FROM {sql.rows_as_of()}"
)


def restore_missing_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append only the deleted category's rows that are still missing, and return them."""
    table = _create_versioned_table(spark, input_dir)
    commit = table.restore_missing_rows(BEFORE_LAST_INCIDENT, _is_deleted_category())
    return changelog.rows_added_by(table.log(), commit.snapshot_id)


RESTORE_MISSING_ROWS_SQL = f"""
    {_DELETED_ROWS} EXCEPT ALL SELECT {sql.ORDER_COLUMNS} FROM {sql.rows_as_of()}"""


def rollback_to_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll the table back to mid-August in one overwrite, and report the impact per category."""
    table = _create_versioned_table(spark, input_dir)
    pre_rollback_time = table.last_commit_time()
    table.rollback(ROLLBACK_TARGET)
    return compare_categories(table.log(), pre_rollback_time)


def _union_snapshots(as_of: object) -> str:
    return f"""(
        SELECT *, false AS is_new FROM {sql.rows_as_of(as_of)}
        UNION ALL SELECT *, true FROM {sql.rows_as_of()})"""


ROLLBACK_TO_SNAPSHOT_SQL = f"""
    SELECT category, count(*) FILTER (is_new) AS rows_before,
        count(*) FILTER (NOT is_new) AS rows_after,
        {sql.money_sum_or_zero("CASE WHEN is_new THEN amount END")} AS amount_before,
        {sql.money_sum_or_zero("CASE WHEN NOT is_new THEN amount END")} AS amount_after
    FROM {_union_snapshots(ROLLBACK_TARGET)} GROUP BY category"""


def snapshot_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rows whose occurrence count has changed since the start of June."""
    return changelog.diff_versions(_read_order_log(spark, input_dir), START_OF_JUNE)


SNAPSHOT_DIFF_SQL = f"""
    SELECT {sql.ORDER_COLUMNS}, count(*) FILTER (NOT is_new) AS old_copies,
        count(*) FILTER (is_new) AS new_copies
    FROM {_union_snapshots(START_OF_JUNE)} GROUP BY ALL HAVING old_copies <> new_copies"""


def kpi_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare current order counts and revenue per category with those before the last incident."""
    return restate_kpis(_read_order_log(spark, input_dir), BEFORE_LAST_INCIDENT)


def _build_restatement_sql(combined_orders_sql: str) -> str:
    return f"""
        SELECT {sql.upper("category")} AS category,
            count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
            {sql.money_sum_or_zero(f"if(is_new, NULL, {sql.DELIVERED_AMOUNT})")} AS old_revenue,
            {sql.money_sum_or_zero(f"if(is_new, {sql.DELIVERED_AMOUNT}, NULL)")} AS new_revenue,
            {sql.money_sum_or_zero(f"if(is_new, 1, -1) * {sql.DELIVERED_AMOUNT}")} AS revenue_change
        FROM {combined_orders_sql} GROUP BY 1"""


_PRE_AND_POST_INCIDENT_ROWS = _union_snapshots(BEFORE_LAST_INCIDENT)
KPI_RESTATEMENT_SQL = _build_restatement_sql(
    sql.latest(_PRE_AND_POST_INCIDENT_ROWS, "is_new, order_id", "ingested_at", "row_id")
)


def expire_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compact commits up to the start of July into one, and return the remaining changelog."""
    table = _create_versioned_table(spark, input_dir)
    table.expire_snapshots(START_OF_JULY)
    return table.log().select("row_id", "row_op", "snapshot_id", "order_id", "amount")


EXPIRE_SNAPSHOTS_SQL = f"""
    WITH old AS (FROM order_log WHERE committed_at <= {sql.timestamp_literal(START_OF_JULY)})
    SELECT row_id, row_op,
        if(committed_at <= {sql.timestamp_literal(START_OF_JULY)},
            (SELECT snapshot_id FROM old ORDER BY committed_at DESC, snapshot_id DESC LIMIT 1),
            snapshot_id) AS snapshot_id,
        order_id, amount
    FROM order_log WHERE row_id NOT IN (SELECT row_id FROM old WHERE row_op = 'delete')"""


def orders_recovery_playbook(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delete and restore a category of web orders, reporting table totals at each step."""
    return _run_drill(read_input(spark, input_dir, "bronze_orders"), "orders").report


ORDERS_RECOVERY_PLAYBOOK_SQL = f"""
    SELECT step, count(record_id) AS order_count, {sql.money_sum("amount")} AS total_amount
    FROM (VALUES (1), (2), (3), (4)) steps(step)
    LEFT JOIN bronze_orders ON step <> 2 OR category IS DISTINCT FROM '{DELETED_CATEGORY}'
    GROUP BY step"""


def sheet_orders_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delete and restore a category of spreadsheet orders, and return the restored rows."""
    return _run_drill(
        read_input(spark, input_dir, "sheet_orders"), "excel_orders"
    ).restored_rows


SHEET_ORDERS_RECOVERY_SQL = f"FROM sheet_orders WHERE category = '{DELETED_CATEGORY}'"


def delete_incident_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each commit that deleted rows, its preceding snapshot and the unrecovered totals."""
    return find_delete_incidents(_read_order_log(spark, input_dir))


DELETE_INCIDENT_REPORT_SQL = f"""
    WITH entries AS (
        SELECT *, sum(if(row_op = 'insert', 1, -1)) OVER so_far AS copies,
            sum(if(row_op = 'insert', 1, -1)) OVER (PARTITION BY data, snapshot_id) AS change,
            row_number() OVER (PARTITION BY data, snapshot_id, row_op) AS copy_no
        FROM (SELECT *, ({sql.ORDER_COLUMNS}) AS data FROM order_log)
        WINDOW so_far AS (PARTITION BY data ORDER BY committed_at))
    SELECT snapshot_id, committed_at,
        (SELECT arg_max(snapshot_id, committed_at) FROM order_log earlier
            WHERE earlier.committed_at < lost.committed_at) AS healthy_snapshot_id,
        (SELECT CAST(sum(if(row_op = 'insert', 1, -1)) AS BIGINT) FROM order_log earlier
            WHERE earlier.committed_at < lost.committed_at) AS rows_before,
        count(*) AS deleted_rows, {sql.money_sum_or_zero("amount")} AS deleted_amount,
        count(*) FILTER (is_missing) AS missing_rows,
        {sql.money_sum_or_zero("if(is_missing, amount, 0)")} AS missing_amount
    FROM (
        SELECT *, copies - change - copy_no
            >= max(copies) OVER (PARTITION BY data ORDER BY committed_at DESC) AS is_missing
        FROM entries) lost
    WHERE row_op = 'delete' GROUP BY snapshot_id, committed_at"""


def orders_load_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load pending batches into a versioned bronze table, and report the resulting KPI changes."""
    lake = Lake.scratch(spark)
    bronze = VersionedTable(lake, BRONZE_ORDERS)
    orders.load_history(lake, read_input(spark, input_dir, "bronze_orders"))
    pre_load_time = bronze.last_commit_time()
    orders.load_batches(lake, read_input(spark, input_dir, "order_batches"), Run().id)
    return restate_kpis(bronze.log(), pre_load_time, tie_break="record_id")


ORDERS_LOAD_RESTATEMENT_SQL = _build_restatement_sql(f"""(
    SELECT *, false AS is_new FROM {sql.orders()}
    UNION ALL SELECT *, true FROM {sql.orders(sql.ALL_ORDER_ROWS)})""")
