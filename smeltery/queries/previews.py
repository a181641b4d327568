"""Row-level previews of individual cleaning rules, for inspecting their effect before silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_lower, normalize_upper, trim_text
from smeltery.functions.times import (
    iso_text,
    parse_date,
    parse_instant,
    parse_local_time,
    add_audit_timestamp,
)
from smeltery.models import orders, sheets, users
from smeltery.queries import sql_parts as sql
from smeltery.schemas import SHEET_COLUMNS
from smeltery.sources.inputs import read_input, read_sheet_history
from smeltery.sources.workbooks import decode_workbooks, read_workbooks


def order_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select web order payments using finance's column names, excluding PII."""
    return read_input(spark, input_dir, "bronze_orders").select(
        "record_id",
        "order_id",
        F.col("payment_method").alias("paid_by"),
        F.col("amount").alias("paid_amount"),
    )


ORDER_PAYMENTS_SQL = """
    SELECT record_id, order_id, payment_method AS paid_by, amount AS paid_amount
    FROM bronze_orders"""


def users_with_an_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return user rows with a non-null ID, which silver requires."""
    return users.drop_null_ids(read_input(spark, input_dir, "raw_users"))


USERS_WITH_AN_ID_SQL = f"FROM {sql.USER_ROWS}"


def completed_without_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return completed web order rows with a non-positive amount."""
    df = read_input(spark, input_dir, "bronze_orders")
    return df.where((F.col("status") == "COMPLETED") & (F.col("amount") <= 0))


COMPLETED_WITHOUT_PAYMENT_SQL = (
    "FROM bronze_orders WHERE status = 'COMPLETED' AND amount <= 0"
)


def delivery_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each web order row's delivery flag, which is null when the status is null."""
    df = read_input(spark, input_dir, "bronze_orders")
    return df.select("record_id", "status", orders.is_delivered().alias("is_delivered"))


DELIVERY_FLAGS_SQL = (
    f"SELECT record_id, status, {sql.IS_DELIVERED} AS is_delivered FROM bronze_orders"
)


def revenue_contributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order's contribution to revenue and to the mean (0 and null if undelivered)."""
    return orders.latest_orders(read_input(spark, input_dir, "bronze_orders")).select(
        "order_id",
        orders.delivered_amount().otherwise(0.0).alias("towards_revenue"),
        orders.delivered_amount().alias("towards_mean"),
    )


REVENUE_CONTRIBUTIONS_SQL = f"""
    SELECT order_id, if({sql.IS_DELIVERED}, amount, 0) AS towards_revenue,
        {sql.DELIVERED_AMOUNT} AS towards_mean
    FROM {sql.orders()}"""


def latest_order_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest raw bronze row for each order, as used to build silver."""
    return orders.latest_orders(read_input(spark, input_dir, "bronze_orders"))


LATEST_ORDER_ROWS_SQL = f"FROM {sql.orders()}"


def sheet_orders_with_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return cleaned spreadsheet orders with their source file and row number."""
    silver_df = sheets.silver_sheet_orders(read_sheet_history(spark, input_dir))
    return silver_df.select(*SHEET_COLUMNS.names, "file_path", "sheet_row")


SHEET_ORDERS_WITH_ORIGIN_SQL = f"""
    SELECT * EXCLUDE ingested_at REPLACE ({sql.SHEET_DATE} AS order_date)
    FROM {sql.sheet_silver()}"""


def typed_workbook_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview uploaded workbook rows, with columns mapped by header and a numeric amount."""
    return (
        decode_workbooks(read_workbooks(spark, input_dir))
        .sheet_rows()
        .drop("ingested_at")
    )


TYPED_WORKBOOK_ROWS_SQL = "FROM workbook_rows"


def trimmed_sheet_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim whitespace from each spreadsheet row's order ID, customer name and city."""
    trimmed_cols = (
        trim_text(name).alias(name) for name in ("order_id", "customer_name", "city")
    )
    return read_input(spark, input_dir, "sheet_orders").select(
        "file_path", "sheet_row", *trimmed_cols
    )


TRIMMED_SHEET_TEXT_SQL = f"""
    SELECT file_path, sheet_row, {sql.trim("order_id")} AS order_id,
        {sql.trim("customer_name")} AS customer_name, {sql.trim("city")} AS city
    FROM sheet_orders"""


def standard_order_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim and uppercase each web order row's customer name and category."""
    normalized_cols = (
        normalize_upper(name).alias(name) for name in ("customer_name", "category")
    )
    return read_input(spark, input_dir, "bronze_orders").select(
        "record_id", *normalized_cols
    )


STANDARD_ORDER_NAMES_SQL = f"""
    SELECT record_id, {sql.upper("customer_name")} AS customer_name,
        {sql.upper("category")} AS category
    FROM bronze_orders"""


def standard_user_logins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim and lowercase each user row's username and email address."""
    normalized_cols = (
        normalize_lower(name).alias(name) for name in ("username", "email")
    )
    return read_input(spark, input_dir, "raw_users").select(
        "record_id", *normalized_cols
    )


STANDARD_USER_LOGINS_SQL = f"""
    SELECT record_id, {sql.lower("username")} AS username, {sql.lower("email")} AS email
    FROM raw_users"""


def narrow_user_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downcast user IDs for systems with 32-bit keys, returning null on overflow."""
    df = read_input(spark, input_dir, "raw_users")
    return df.select("record_id", "id", F.col("id").try_cast("int").alias("narrow_id"))


NARROW_USER_IDS_SQL = (
    "SELECT record_id, id, TRY_CAST(id AS INTEGER) AS narrow_id FROM raw_users"
)


def sheet_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw and parsed order date for each spreadsheet row."""
    return read_input(spark, input_dir, "sheet_orders").select(
        "file_path",
        "sheet_row",
        "order_date",
        parse_date(trim_text("order_date")).alias("read_as"),
    )


SHEET_DATES_SQL = f"""
    SELECT file_path, sheet_row, order_date, {sql.SHEET_DATE} AS read_as FROM sheet_orders"""


def user_load_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw and parsed ingestion timestamp for each user row."""
    df = read_input(spark, input_dir, "raw_users")
    return df.select(
        "record_id", "ingested_at", parse_local_time("ingested_at").alias("read_as")
    )


USER_LOAD_TIMES_SQL = f"""
    SELECT record_id, ingested_at, {sql.USER_LOAD_TIME} AS read_as FROM raw_users"""


def batch_order_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw and parsed order timestamp for each pending batch record."""
    return read_input(spark, input_dir, "order_batches").select(
        "record_id",
        "order_timestamp",
        parse_instant("order_timestamp").alias("read_as"),
    )


BATCH_ORDER_TIMES_SQL = f"""
    SELECT record_id, order_timestamp, {sql.ORDER_TIMESTAMP} AS read_as FROM order_batches"""


def page_load_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the ISO ingestion timestamp assigned to the users in each fetched page."""
    pages_df = read_input(spark, input_dir, "user_payloads")
    return pages_df.select("payload_id", iso_text("fetched_at").alias("ingested_at"))


PAGE_LOAD_TIMES_SQL = f"""
    SELECT payload_id, {sql.format_iso_timestamp("fetched_at")} AS ingested_at FROM user_payloads"""


def stamped_sheet_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the same export timestamp to every spreadsheet row."""
    return add_audit_timestamp(
        read_input(spark, input_dir, "sheet_orders"), "exported_at"
    )


STAMPED_SHEET_EXPORT_SQL = "FROM sheet_orders"
