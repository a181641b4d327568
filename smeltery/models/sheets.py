"""Spreadsheet order models: deduplicated orders, quality checks, and sales KPIs by category."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import (
    add_totals,
    exact_total,
    mean_from_total,
    round_total,
)
from smeltery.functions.text import folder_key, trim_text
from smeltery.functions.times import parse_date, add_audit_timestamp
from smeltery.operators.dedup import dedup_latest
from smeltery.operators.quality import (
    Check,
    check_positive_not_null,
    check_rows,
    check_unique,
)

# Deduplication order: the latest upload takes precedence, then the last row within a file.
ENTRY_ORDER = ("uploaded_at", "file_path", "sheet_row")


def get_latest_entries(bronze_df: DataFrame) -> DataFrame:
    """Return the latest raw entry per order id. Ids that differ in whitespace are distinct."""
    return dedup_latest(bronze_df, ["order_id"], ENTRY_ORDER)


def is_valid_order() -> Column:
    """Return a predicate for orders with a positive amount.

    Apply it after deduplication so that an older entry cannot replace an invalid latest entry.
    """
    return F.col("amount") > 0


def is_withdrawn() -> Column:
    return ~F.coalesce(is_valid_order(), F.lit(False))


def clean_entries(entries_df: DataFrame) -> DataFrame:
    """Trim text and parse the order date, keeping the raw id and any ``unreadable_date`` text."""
    order_date = parse_date(trim_text("order_date"))
    return entries_df.withColumns(
        {
            **{
                name: trim_text(name)
                for name in ("order_id", "customer_name", "category", "city")
            },
            "order_date": order_date,
            "source_order_id": F.col("order_id"),
            "unreadable_date": F.when(F.isnull(order_date), F.col("order_date")),
        }
    )


def silver_sheet_orders(
    bronze_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return one cleaned row per valid order, with lineage columns and a city partition key."""
    return to_silver(get_latest_entries(bronze_df).where(is_valid_order()), run_time)


def to_silver(entries_df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    orders_df = add_audit_timestamp(clean_entries(entries_df), "processed_at", run_time)
    return orders_df.withColumn("city_key", folder_key("city"))


def get_withdrawn_entries(bronze_df: DataFrame) -> DataFrame:
    """Return the cleaned entries that delete their order from silver unless superseded."""
    return clean_entries(bronze_df.where(is_withdrawn()))


def silver_checks() -> list[Check]:
    return [
        check_unique("repeated_ids", "order_id"),
        check_positive_not_null("bad_amounts", "amount"),
        check_rows("bad_dates", F.isnotnull("unreadable_date")),
    ]


def sales_sums(orders_df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute partial KPI aggregates per category and city. A weight of -1 retracts a row."""
    row_weight = F.lit(1) if weight is None else weight
    return orders_df.groupBy("category", "city").agg(
        F.sum(row_weight).alias("orders"),
        F.sum(F.when(F.isnotnull("amount"), row_weight).otherwise(0)).alias(
            "priced_orders"
        ),
        exact_total("amount", weight).alias("sales"),
    )


def kpis_from_sums(sums_df: DataFrame) -> DataFrame:
    """Roll up partial aggregates into the published KPIs per category.

    ``top_city`` is the last city alphabetically, not the best-selling one.
    """
    sales = add_totals("sales")
    priced_orders = F.sum("priced_orders")
    return sums_df.groupBy("category").agg(
        F.sum("orders").alias("total_orders"),
        F.when(priced_orders > 0, round_total(sales)).alias("total_sales"),
        mean_from_total(sales, priced_orders).alias("avg_order_value"),
        F.max("city").alias("top_city"),
    )


def gold_sales_kpis(
    orders_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Compute order count, total sales, average order value and ``top_city`` per category.

    Accepts silver or bronze rows. Pre-aggregating by city keeps the large aggregation hash-based;
    taking the maximum of a string column directly would make Spark sort every row.
    """
    return add_audit_timestamp(
        kpis_from_sums(sales_sums(orders_df)), "calculated_at", run_time
    )
