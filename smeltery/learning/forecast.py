"""Forecast daily revenue per category using a linear trend and weekly seasonality."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import exact_total, total_to_double
from smeltery.functions.times import utc_date
from smeltery.models.orders import clean_orders, delivered_amount, latest_orders
from smeltery.session import create_literal_df

DAYS_PER_WEEK = 7


def category_revenue_forecast(bronze: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue from a least-squares fit of one slope and seven weekday intercepts.

    The history spans the first to the last ingestion date. If it is shorter than two weeks, the
    result is empty. The fit has a closed form: the slope comes from regressing revenue on the day
    index, centered per weekday. Calendar terms are the same for every category, and days without
    revenue contribute nothing to the remaining sums, so one aggregation fits all categories.
    """
    first_day, last_day = bronze.agg(
        utc_date(F.min("ingested_at")), utc_date(F.max("ingested_at"))
    ).first()
    num_days = 0 if first_day is None else (last_day - first_day).days + 1
    if num_days < 2 * DAYS_PER_WEEK:
        schema = "category string, forecast_date date, forecast_revenue double"
        return create_literal_df(bronze.sparkSession, [], schema)

    days_by_weekday = [
        range(weekday, num_days, DAYS_PER_WEEK) for weekday in range(DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (i - mean_days[i % DAYS_PER_WEEK]) ** 2 for i in range(num_days)
    )

    day, revenue = F.col("day"), F.col("revenue")
    centered_day = day - F.lit(mean_days)[day % DAYS_PER_WEEK]
    weekday_means = (
        F.sum(F.when(day % DAYS_PER_WEEK == weekday, revenue).otherwise(0.0))
        / len(days)
        for weekday, days in enumerate(days_by_weekday)
    )
    coefficients_df = (
        clean_orders(latest_orders(bronze))
        .withColumn("day", F.date_diff(utc_date("order_timestamp"), F.lit(first_day)))
        .where((delivered_amount() > 0) & day.between(0, num_days - 1))
        .groupBy("category", "day")
        .agg(total_to_double(exact_total("amount")).alias("revenue"))
        .groupBy("category")
        .agg(
            (F.sum(centered_day * revenue) / sum_of_squares).alias("slope"),
            F.array(*weekday_means).alias("means"),
        )
    )
    forecast_days = F.sequence(F.lit(num_days), F.lit(num_days + horizon_days - 1))
    return coefficients_df.withColumn("day", F.explode(forecast_days)).select(
        "category",
        F.date_add(F.lit(first_day), day).alias("forecast_date"),
        (F.col("means")[day % DAYS_PER_WEEK] + F.col("slope") * centered_day).alias(
            "forecast_revenue"
        ),
    )
