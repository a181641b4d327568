"""Web order models: latest state per order, data quality checks, and revenue by category."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import (
    exact_total,
    mean_from_total,
    money_total,
    round_total,
)
from smeltery.functions.text import normalize_lower, normalize_upper
from smeltery.functions.times import add_audit_timestamp
from smeltery.operators.dedup import dedup_latest
from smeltery.operators.quality import Check, check_positive, check_unique
from smeltery.tables.declared import CLEAN_ORDER

# All rows in a load share one ingestion timestamp, so record_id breaks ties.
ARRIVAL_ORDER = ("ingested_at", "record_id")

# Statuses that count toward revenue. Matched exactly, without normalization.
DELIVERED_STATUSES = ("COMPLETED", "SHIPPED")


def latest_orders(bronze: DataFrame) -> DataFrame:
    """Return the latest raw record for each order id. Ids are compared without normalization."""
    return dedup_latest(bronze, ["order_id"], ARRIVAL_ORDER)


def is_delivered() -> Column:
    return F.col("status").isin(*DELIVERED_STATUSES)


def delivered_amount() -> Column:
    return F.when(is_delivered(), F.col("amount"))


def delivered_revenue() -> Column:
    """Sum the amounts of delivered orders to cent precision, returning 0 if there are none."""
    return money_total(delivered_amount())


def customer() -> Column:
    """Return the customer key: the normalized email address, or null if it is empty."""
    return F.nullif(normalize_lower("customer_email"), F.lit(""))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Normalize customer names and categories, and add the ``is_delivered`` flag."""
    return orders.withColumns(
        {
            "customer_name": normalize_upper("customer_name"),
            "category": normalize_upper("category"),
            "is_delivered": is_delivered(),
        }
    )


def to_silver(orders: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Clean orders and project them to the silver schema, which excludes the email address."""
    return add_audit_timestamp(
        clean_orders(orders).select(*CLEAN_ORDER.names), "transformed_at", timestamp
    )


def silver_orders(bronze: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Return one cleaned row per order. Invalid amounts are kept for the quality checks to flag."""
    return to_silver(latest_orders(bronze), timestamp)


def silver_checks() -> list[Check]:
    return [
        check_positive("nonpositive_amounts", "amount"),
        check_unique("repeated_ids", "order_id"),
    ]


def revenue_sums(weight: Column | None = None) -> list[Column]:
    """Return the additive aggregates over silver orders from which the KPIs are derived.

    Each row's contribution is multiplied by ``weight``: -1 retracts the row and 0 excludes it.
    """
    row_weight = F.lit(1) if weight is None else weight
    delivered = F.col("is_delivered")

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, row_weight).otherwise(0))

    return [
        F.sum(row_weight).alias("total_orders"),
        weighted_count_if(delivered).alias("successful_orders"),
        weighted_count_if(delivered & F.isnotnull("amount")).alias("priced_orders"),
        exact_total(F.when(delivered, F.col("amount")), weight).alias("revenue"),
    ]


def kpis_from_sums(sums: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive the published KPIs. Revenue is null if every order is delivered with a null amount."""
    priced_orders = F.col("priced_orders")
    revenue = F.col("revenue")
    has_revenue = (priced_orders > 0) | (
        F.col("total_orders") > F.col("successful_orders")
    )
    return sums.select(
        "category",
        "total_orders",
        "successful_orders",
        F.when(has_revenue, round_total(revenue)).alias("total_revenue"),
        mean_from_total(revenue, priced_orders).alias("avg_order_value"),
        *passthrough_columns,
    )


def gold_financial_kpis(
    silver: DataFrame, timestamp: datetime | None = None
) -> DataFrame:
    """Compute total orders, plus delivered order count, revenue and average value, by category."""
    sums = silver.groupBy("category").agg(*revenue_sums())
    return add_audit_timestamp(kpis_from_sums(sums), "last_calculated_at", timestamp)


def sort_by_revenue(kpis: DataFrame) -> DataFrame:
    return kpis.orderBy(F.desc_nulls_last("total_revenue"))
