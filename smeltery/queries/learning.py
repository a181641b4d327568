"""Queries that train machine learning models on the ingested web orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.times import midnight
from smeltery.learning import failure_risk, forecast, segments
from smeltery.queries import sql_parts as sql
from smeltery.sources.inputs import read_input
from smeltery.tables.lake import Lake

TRAINING_CUTOFF = midnight("2026-08-01")
SEGMENTS_AS_OF = date(2026, 10, 1)


def order_failure_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on orders finalized before August, and predict failure probability for the rest."""
    bronze = read_input(spark, input_dir, "bronze_orders")
    scores = failure_risk.train_and_score(Lake.scratch(spark), bronze, TRAINING_CUTOFF)
    return scores.select("order_id", "label", "failure_probability")


def customer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    rfm_features = segments.buying_habits(
        read_input(spark, input_dir, "bronze_orders"), SEGMENTS_AS_OF
    )
    return segments.segment_customers(Lake.scratch(spark), rfm_features)


def category_revenue_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks of daily revenue per category from its trend and weekly seasonality."""
    return forecast.category_revenue_forecast(
        read_input(spark, input_dir, "bronze_orders")
    )


CATEGORY_REVENUE_FORECAST_SQL = f"""
    WITH span AS (
        SELECT min({sql.utc_date("ingested_at")}) AS first_day,
            max({sql.utc_date("ingested_at")}) - first_day + 1 AS days
        FROM bronze_orders HAVING days >= 14),
    sales AS (
        SELECT {sql.upper("category")} AS category,
            {sql.utc_date("order_timestamp")} - first_day AS t, {sql.exact_sum("amount")} AS y
        FROM {sql.orders()}, span
        WHERE {sql.IS_DELIVERED} AND amount > 0 AND t >= 0 AND t < days GROUP BY 1, 2),
    series AS (
        SELECT category, t, CAST(sum(y) AS DOUBLE) AS y
        FROM (FROM sales UNION ALL
            SELECT DISTINCT category, unnest(range(days)), 0 FROM sales, span)
        GROUP BY 1, 2),
    weekdays AS (
        SELECT category, t % 7 AS weekday, avg(t) AS mean_t, avg(y) AS mean_y,
            sum(regr_sxy(y, t)) OVER own / sum(regr_sxx(y, t)) OVER own AS slope
        FROM series GROUP BY 1, 2 WINDOW own AS (PARTITION BY category))
    SELECT category, first_day + CAST(t AS INTEGER) AS forecast_date,
        mean_y + slope * (t - mean_t) AS forecast_revenue
    FROM (SELECT first_day, unnest(range(days, days + 28)) AS t FROM span)
    JOIN weekdays ON weekday = t % 7"""
