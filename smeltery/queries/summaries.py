"""Simple aggregate queries over the ingested data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.money import money_mean, money_sum, money_total
from smeltery.functions.times import utc_date
from smeltery.models import orders, sheets, users
from smeltery.queries import sql_parts as sql
from smeltery.sources.inputs import read_input, read_sheet_history

LATEST_LOADS_LIMIT = 5


def _read_latest_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return orders.latest_orders(read_input(spark, input_dir, "bronze_orders"))


def _read_sheet_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return sheets.silver_sheet_orders(read_sheet_history(spark, input_dir))


def _read_user_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    return users.silver_users_detailed(read_input(spark, input_dir, "raw_users"))


def bronze_order_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the web order rows in bronze."""
    return read_input(spark, input_dir, "bronze_orders").agg(
        F.count("*").alias("row_count")
    )


BRONZE_ORDER_COUNT_SQL = "SELECT count(*) AS row_count FROM bronze_orders"


def newest_order_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return row counts for the five most recent web order loads."""
    by_load = read_input(spark, input_dir, "bronze_orders").groupBy("ingested_at")
    row_counts = by_load.agg(F.count("*").alias("row_count"))
    return row_counts.orderBy(F.desc("ingested_at")).limit(LATEST_LOADS_LIMIT)


NEWEST_ORDER_LOADS_SQL = f"""
    SELECT ingested_at, count(*) AS row_count FROM bronze_orders
    GROUP BY 1 ORDER BY 1 DESC LIMIT {LATEST_LOADS_LIMIT}"""


def daily_load_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum all amounts per UTC load date as a control total, rounded to cents."""
    bronze = read_input(spark, input_dir, "bronze_orders")
    by_load_date = bronze.groupBy(utc_date("ingested_at").alias("load_date"))
    return by_load_date.agg(money_total("amount").alias("total_amount"))


DAILY_LOAD_AMOUNTS_SQL = f"""
    SELECT {sql.utc_date("ingested_at")} AS load_date, {sql.money_sum_or_zero("amount")} AS total_amount
    FROM bronze_orders GROUP BY 1"""


def deliveries_by_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count delivered orders per payment method."""
    by_method = _read_latest_orders(spark, input_dir).groupBy("payment_method")
    return by_method.agg(F.count_if(orders.is_delivered()).alias("delivered_orders"))


DELIVERIES_BY_PAYMENT_SQL = f"""
    SELECT payment_method, count(*) FILTER ({sql.IS_DELIVERED}) AS delivered_orders
    FROM {sql.orders()} GROUP BY 1"""


def revenue_by_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue from delivered orders per payment method, or 0 if there are none."""
    by_method = _read_latest_orders(spark, input_dir).groupBy("payment_method")
    return by_method.agg(orders.delivered_revenue().alias("revenue"))


REVENUE_BY_PAYMENT_SQL = f"""
    SELECT payment_method, {sql.REVENUE} AS revenue FROM {sql.orders()} GROUP BY 1"""


def order_value_by_payment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the average value of delivered orders per payment method, or null if there are none."""
    by_method = _read_latest_orders(spark, input_dir).groupBy("payment_method")
    return by_method.agg(money_mean(orders.delivered_amount()).alias("avg_order_value"))


ORDER_VALUE_BY_PAYMENT_SQL = f"""
    SELECT payment_method, {sql.money_mean(sql.DELIVERED_AMOUNT)} AS avg_order_value
    FROM {sql.orders()} GROUP BY 1"""


def sales_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the spreadsheet order count, total sales and average order value per city."""
    by_city = _read_sheet_orders(spark, input_dir).groupBy("city")
    return by_city.agg(
        F.count("*").alias("total_orders"),
        money_sum("amount").alias("total_sales"),
        money_mean("amount").alias("avg_order_value"),
    )


SALES_BY_CITY_SQL = f"""
    SELECT city, count(*) AS total_orders, {sql.money_sum("amount")} AS total_sales,
        {sql.money_mean("amount")} AS avg_order_value
    FROM {sql.sheet_silver()} GROUP BY 1"""


def last_city_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the alphabetically last city per category; ``top_city`` is not a sales ranking."""
    # max() on a string column requires a sort, so reduce to distinct cities first. The count
    # filter stops the optimizer from removing that pre-aggregation as redundant.
    cities = (
        _read_sheet_orders(spark, input_dir)
        .groupBy("category", "city")
        .count()
        .where("count > 0")
    )
    return cities.groupBy("category").agg(F.max("city").alias("top_city"))


LAST_CITY_BY_CATEGORY_SQL = f"""
    SELECT category, max(city) AS top_city FROM {sql.sheet_silver()} GROUP BY 1"""


def emails_by_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count users and non-null email addresses per load."""
    by_load = _read_user_loads(spark, input_dir).groupBy("ingested_at")
    return by_load.agg(
        F.count("user_id").alias("users"), F.count("email_address").alias("emails")
    )


EMAILS_BY_LOAD_SQL = f"""
    SELECT {sql.USER_LOAD_TIME} AS ingested_at, count(id) AS users, count(email) AS emails
    FROM {sql.USER_ROWS} GROUP BY 1"""


def staff_by_company(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact distinct user count per company across all loads."""
    by_company = _read_user_loads(spark, input_dir).groupBy("company_name")
    return by_company.agg(F.count_distinct("user_id").alias("users"))


STAFF_BY_COMPANY_SQL = f"""
    SELECT {sql.trim("company_name")} AS company_name, count(DISTINCT id) AS users
    FROM {sql.USER_ROWS} GROUP BY 1"""


def user_first_and_last_seen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last ingestion timestamp for each user."""
    by_user = _read_user_loads(spark, input_dir).groupBy("user_id")
    return by_user.agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )


USER_FIRST_AND_LAST_SEEN_SQL = f"""
    SELECT id AS user_id, min({sql.USER_LOAD_TIME}) AS first_at,
        max({sql.USER_LOAD_TIME}) AS last_at
    FROM {sql.USER_ROWS} GROUP BY 1"""
