"""Queries that monitor the order feed and reconcile it with spreadsheet orders."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries import sql_parts as sql
from smeltery.reports import monitoring, reconciliation
from smeltery.sources.inputs import read_input, read_sheet_history


def _read_bronze_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "bronze_orders")


def duplicate_order_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate order IDs, distinguishing redeliveries, updates and same-load conflicts."""
    return monitoring.duplicate_order_keys(_read_bronze_orders(spark, input_dir))


DUPLICATE_ORDER_KEYS_SQL = """
    SELECT order_id, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count,
        count(DISTINCT state) AS state_count, min(ingested_at) AS first_ingested_at,
        max(ingested_at) AS last_ingested_at,
        count(DISTINCT state) FILTER (is_last) > 1 AS latest_is_tied
    FROM (
        SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY order_id) AS is_last,
            (customer_name, customer_email, category, amount, payment_method, status,
                order_timestamp) AS state
        FROM bronze_orders)
    GROUP BY order_id HAVING count(*) > 1"""


def orders_gate_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the orders quality gate for each past load, and report its result and gold freshness."""
    return monitoring.orders_gate_history(_read_bronze_orders(spark, input_dir))


ORDERS_GATE_HISTORY_SQL = """
    WITH spans AS (
        SELECT ingested_at AS since, amount, coalesce(lead(ingested_at)
            OVER (PARTITION BY order_id ORDER BY ingested_at, record_id), 'infinity') AS until
        FROM bronze_orders)
    SELECT *, nonpositive_amounts = 0 AS passed,
        max(ingested_at) FILTER (nonpositive_amounts = 0) OVER (ORDER BY ingested_at) AS gold_as_of
    FROM (
        SELECT ingested_at, count(*) AS bronze_rows,
            count(*) FILTER (until > ingested_at) AS silver_rows,
            count(*) FILTER (until > ingested_at AND amount <= 0) AS nonpositive_amounts
        FROM (SELECT DISTINCT ingested_at FROM bronze_orders) JOIN spans ON since <= ingested_at
        GROUP BY ingested_at)"""


def order_load_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report bronze ingestion latency for new orders by load date."""
    return monitoring.order_load_lateness(_read_bronze_orders(spark, input_dir))


ORDER_LOAD_LATENESS_SQL = f"""
    SELECT {sql.utc_date("ingested_at")} AS load_date, count(*) AS new_orders,
        count(*) - count(delay) AS undated_orders, count(*) FILTER (delay < 0) AS future_orders,
        count(*) FILTER (delay > 86400) AS late_orders,
        median(delay) FILTER (delay >= 0) AS median_delay,
        max(delay) FILTER (delay >= 0) AS max_delay
    FROM (
        SELECT ingested_at, (epoch_us(ingested_at) - epoch_us(order_timestamp)) / 1000000 AS delay
        FROM bronze_orders WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, record_id) = 1)
    GROUP BY 1"""


def order_amount_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders over 20 times their category's median amount, e.g. cents sent as whole units."""
    return monitoring.order_amount_outliers(_read_bronze_orders(spark, input_dir))


ORDER_AMOUNT_OUTLIERS_SQL = f"""
    SELECT *, amount / category_median AS ratio
    FROM (
        SELECT *, quantile_disc(amount, 0.5) OVER (PARTITION BY category) AS category_median
        FROM (SELECT order_id, {sql.upper("category")} AS category, amount FROM {sql.orders()})
        WHERE amount > 0)
    WHERE ratio > 20"""


def order_status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report order status transitions across loads and their average duration."""
    return monitoring.order_status_transitions(_read_bronze_orders(spark, input_dir))


ORDER_STATUS_TRANSITIONS_SQL = f"""
    WITH stays AS (
        FROM (SELECT * REPLACE ({sql.upper("status")} AS status) FROM bronze_orders)
        WHERE order_id <> '' AND status IS NOT NULL
        QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at, record_id))
    SELECT from_status, status AS to_status, count(*) AS transitions,
        count(DISTINCT order_id) AS order_count, avg(micros) / 3600000000 AS avg_hours
    FROM (
        SELECT *, lag(status) OVER in_time AS from_status,
            epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER in_time AS micros
        FROM stays WINDOW in_time AS (PARTITION BY order_id ORDER BY ingested_at, record_id))
    WHERE from_status IS NOT NULL GROUP BY 1, 2"""


def channel_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile web and spreadsheet orders, flagging unmatched orders and amount mismatches."""
    sheet_rows = read_sheet_history(spark, input_dir)
    return reconciliation.channel_reconciliation(
        _read_bronze_orders(spark, input_dir), sheet_rows
    )


def _with_trimmed_id(table: str) -> str:
    trimmed = sql.trim("order_id")
    return (
        f"(SELECT * REPLACE ({trimmed} AS order_id) FROM {table} WHERE {trimmed} <> '')"
    )


CHANNEL_RECONCILIATION_SQL = f"""
    SELECT order_id, web.amount AS web_amount, sheet.amount AS sheet_amount,
        CASE WHEN sheet.file_path IS NULL THEN 'web_only'
            WHEN web.record_id IS NULL THEN 'sheet_only'
            WHEN coalesce(web.amount, sheet.amount) IS NULL
                OR abs(web.amount - sheet.amount) < 0.005 THEN 'agree'
            ELSE 'differ' END AS outcome
    FROM {sql.orders(_with_trimmed_id("bronze_orders"))} web
    FULL JOIN {sql.latest_sheet_rows(_with_trimmed_id("sheet_orders"))} sheet USING (order_id)"""


def sheet_layer_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile spreadsheet row counts and amounts between bronze and silver."""
    return reconciliation.sheet_layer_reconciliation(
        read_sheet_history(spark, input_dir)
    )


_ROW_OUTCOMES = ("superseded", "dropped", "kept")
_ROWS_BY_OUTCOME = ", ".join(
    f"count(*) FILTER (fate = '{outcome}') AS {outcome}_rows"
    for outcome in _ROW_OUTCOMES
)
_AMOUNTS_BY_OUTCOME = ", ".join(
    sql.money_sum_or_zero(f"if(fate = '{outcome}', amount, NULL)")
    + f" AS {outcome}_amount"
    for outcome in _ROW_OUTCOMES
)
SHEET_LAYER_RECONCILIATION_SQL = f"""
    SELECT {sql.trim("category")} AS category, count(*) AS bronze_rows, {_ROWS_BY_OUTCOME},
        {sql.money_sum_or_zero("amount")} AS bronze_amount, {_AMOUNTS_BY_OUTCOME}
    FROM (
        SELECT *, CASE WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN amount > 0 THEN 'kept' ELSE 'dropped' END AS fate
        FROM sheet_orders
        WINDOW newest_first AS (
            PARTITION BY order_id ORDER BY ingested_at DESC, file_path DESC, sheet_row DESC))
    GROUP BY 1"""
