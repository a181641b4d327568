"""Revenue and customer reports over the ingested orders."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.marts import publish_mart
from smeltery.queries import sql_parts as sql
from smeltery.reports import customers, revenue
from smeltery.sources.inputs import read_input, read_sheet_history
from smeltery.tables.lake import Lake

_ORDERS = f"""(
    SELECT * REPLACE ({sql.upper("category")} AS category, {sql.CUSTOMER_KEY} AS customer_email)
    FROM {sql.orders()})"""


def _read_bronze_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "bronze_orders")


def _build_mart(spark: SparkSession, input_dir: str, mart_name: str) -> DataFrame:
    return publish_mart(
        Lake.scratch(spark), mart_name, _read_bronze_orders(spark, input_dir)
    )


def daily_category_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish revenue by day and category, with a trailing seven-day total."""
    return _build_mart(spark, input_dir, "daily_category_revenue")


DAILY_CATEGORY_REVENUE_SQL = f"""
    SELECT order_date, category, total_orders, {sql.round_to_cents("total")} AS revenue,
        {sql.round_to_cents("sum(total) OVER week")} AS revenue_7d
    FROM (
        SELECT {sql.utc_date("order_timestamp")} AS order_date, category, count(*) AS total_orders,
            coalesce({sql.exact_sum(sql.DELIVERED_AMOUNT)}, 0) AS total
        FROM {_ORDERS} WHERE order_timestamp IS NOT NULL GROUP BY 1, 2)
    WINDOW week AS (PARTITION BY category ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def revenue_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue over a cube of category and payment method."""
    return revenue.revenue_subtotals(_read_bronze_orders(spark, input_dir))


REVENUE_SUBTOTALS_SQL = f"""
    SELECT ['both', 'category', 'payment', 'total'][grouping(category, payment_method) + 1]
            AS grain,
        category, payment_method, count(*) AS total_orders,
        count(DISTINCT customer_email) AS customers, {sql.REVENUE} AS revenue
    FROM {_ORDERS} GROUP BY CUBE (category, payment_method) HAVING count(*) > 0"""


def top_cities_by_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three cities by sales for each spreadsheet order category."""
    return revenue.top_cities_by_sales(read_sheet_history(spark, input_dir))


TOP_CITIES_BY_SALES_SQL = f"""
    SELECT category,
        CAST(row_number() OVER (PARTITION BY category ORDER BY city_sales DESC, city) AS INTEGER)
            AS city_rank,
        city, city_orders, city_sales, city_sales / CAST(all_sales AS DOUBLE) AS sales_share
    FROM (
        SELECT category, city, count(*) AS city_orders, {sql.money_sum("amount")} AS city_sales,
            sum({sql.exact_sum("amount")}) OVER (PARTITION BY category) AS all_sales
        FROM {sql.sheet_silver()} GROUP BY category, city)
    WHERE city <> '' QUALIFY city_rank <= 3"""


def revenue_by_user_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join orders to users on email and aggregate orders, buyers and revenue by user city."""
    raw_users_df = read_input(spark, input_dir, "raw_users")
    return revenue.revenue_by_user_city(
        _read_bronze_orders(spark, input_dir), raw_users_df
    )


REVENUE_BY_USER_CITY_SQL = f"""
    SELECT user_id IS NOT NULL AS matched, city, count(*) AS total_orders,
        count(DISTINCT user_id) AS buyers, {sql.REVENUE} AS revenue
    FROM {_ORDERS} LEFT JOIN (
        FROM (SELECT {sql.CLEAN_USER_COLUMNS} FROM {sql.LATEST_USERS})
        WHERE user_id <> 0 AND contains(email_address, '@')
        QUALIFY user_id = min(user_id) OVER (PARTITION BY email_address)
    ) ON email_address = customer_email
    GROUP BY 1, 2"""


def customer_order_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish per-customer order count, revenue, first/last order, longest gap and top category."""
    return _build_mart(spark, input_dir, "customer_order_summary")


CUSTOMER_ORDER_SUMMARY_SQL = f"""
    SELECT customer_email, count(*) AS total_orders, {sql.REVENUE} AS revenue,
        min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
        max(gap) // 1000000 AS longest_gap_seconds,
        first(category ORDER BY uses DESC, category) AS top_category
    FROM (
        SELECT *, count(category) OVER (PARTITION BY customer_email, category) AS uses,
            epoch_us(order_timestamp) - lag(epoch_us(order_timestamp))
                OVER (PARTITION BY customer_email ORDER BY order_timestamp) AS gap
        FROM {_ORDERS} WHERE customer_email IS NOT NULL)
    GROUP BY customer_email"""


def customer_revenue_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish customers ranked by revenue, with the cumulative revenue share."""
    return _build_mart(spark, input_dir, "customer_revenue_ranking").orderBy(
        "revenue_rank"
    )


CUSTOMER_REVENUE_RANKING_SQL = f"""
    SELECT *, row_number() OVER best_first AS revenue_rank,
        {sql.exact_sum("revenue")} OVER best_first / {sql.exact_sum("revenue")} OVER ()
            AS running_share
    FROM (
        SELECT customer_email, {sql.REVENUE} AS revenue FROM {_ORDERS}
        WHERE {sql.IS_DELIVERED} AND amount > 0 AND customer_email IS NOT NULL GROUP BY 1)
    WINDOW best_first AS (ORDER BY revenue DESC, customer_email) ORDER BY revenue_rank"""


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of delivered order value by category."""
    return revenue.order_value_quantiles(_read_bronze_orders(spark, input_dir))


def approx_monthly_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish daily sketches and use them to estimate monthly and cumulative distinct customers."""
    return customers.estimate_monthly_customers(
        _build_mart(spark, input_dir, "daily_customer_sketches")
    )
