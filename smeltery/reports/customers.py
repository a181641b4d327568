"""Customer-level gold tables and reports, and approximate distinct customer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import add_totals, exact_total, round_total
from smeltery.functions.sketches import distinct_sketch
from smeltery.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    format_month,
    utc_date,
)
from smeltery.models.orders import (
    clean_orders,
    customer,
    delivered_amount,
    latest_orders,
)
from smeltery.operators.ordered import LARGE_GROUP_ROWS, RangePartitionedGroups
from smeltery.session import materialize


def customer_orders(bronze: DataFrame) -> DataFrame:
    """Return the latest cleaned orders that have a customer, with ``customer_email`` normalized."""
    orders = clean_orders(latest_orders(bronze)).withColumn(
        "customer_email", customer()
    )
    return orders.where(F.isnotnull("customer_email"))


def customer_order_summary(
    bronze: DataFrame, large_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return order count, revenue, first/last order time, longest gap and top category by customer."""
    orders = materialize(
        customer_orders(bronze).select(
            "customer_email",
            "category",
            "order_timestamp",
            delivered_amount().alias("amount"),
        ),
        "customer-orders",
    )
    category_totals = orders.groupBy("customer_email", "category").agg(
        F.count("*").alias("orders"),
        exact_total("amount").alias("revenue"),
        F.min("order_timestamp").alias("first_at"),
        F.max("order_timestamp").alias("last_at"),
    )
    most_frequent = F.min(
        F.when(F.isnotnull("category"), F.struct(-F.col("orders"), "category"))
    )
    totals = category_totals.groupBy("customer_email").agg(
        F.sum("orders").alias("total_orders"),
        round_total(add_totals("revenue")).alias("revenue"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        most_frequent["category"].alias("top_category"),
    )
    return totals.join(
        _compute_longest_order_gaps(orders, large_rows), "customer_email", "left"
    ).select(
        *totals.drop("top_category").columns, "longest_gap_seconds", "top_category"
    )


def _compute_longest_order_gaps(orders: DataFrame, large_rows: int) -> DataFrame:
    """Compute each customer's longest gap between consecutive orders, in seconds.

    Timestamps are deduplicated first; orders that share a timestamp have a gap of 0.
    """
    order_times = orders.dropna(subset="order_timestamp").groupBy(
        "customer_email", "order_timestamp"
    )
    order_times = materialize(order_times.count(), "order-times")
    partitioned = RangePartitionedGroups.cut_large(
        order_times, ["customer_email"], ["order_timestamp"], large_rows
    )
    gap = micros_between("previous_at", "order_timestamp")
    max_gap = F.max(F.coalesce(gap, F.when(F.col("count") > 1, 0)))
    return (
        partitioned.with_previous("previous_at", F.col("order_timestamp"))
        .rows.groupBy("customer_email")
        .agg(
            F.call_function("div", max_gap, F.lit(MICROS_PER_SECOND)).alias(
                "longest_gap_seconds"
            )
        )
    )


def customer_revenue_ranking(bronze: DataFrame) -> DataFrame:
    """Rank paying customers by revenue, with cumulative share, avoiding a single-partition sort."""
    customers = (
        customer_orders(bronze)
        .where(delivered_amount() > 0)
        .groupBy("customer_email")
        .agg(exact_total("amount").alias("paid"))
        .withColumn("shortfall", -round_total("paid"))
    )
    ranked = RangePartitionedGroups.cut_all(
        customers, [], ["shortfall", "customer_email"]
    ).with_running_sums(
        customers=F.lit(1), cents=F.round("paid.exact", 2), huge=F.col("paid.huge")
    )
    running_revenue, total_revenue = (
        F.col(f"{prefix}_cents").cast("double") + F.col(f"{prefix}_huge")
        for prefix in ("running", "total")
    )
    return ranked.rows.select(
        "customer_email",
        round_total("paid").alias("revenue"),
        F.col("running_customers").alias("revenue_rank"),
        F.try_divide(running_revenue, total_revenue).alias("running_share"),
    ).orderBy("revenue_rank")


def daily_customer_sketches(bronze: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog (HLL) sketch of distinct customers per UTC order date."""
    return (
        bronze.select(
            utc_date("order_timestamp").alias("order_date"),
            customer().alias("customer"),
        )
        .dropna()
        .groupBy("order_date")
        .agg(distinct_sketch("customer").alias("customers"))
    )


def estimate_monthly_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers by merging the daily HLL sketches."""
    monthly_sketches = daily_sketches.groupBy(
        format_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("active_days"),
        F.hll_union_agg("customers").alias("customers"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_sketch = F.hll_union_agg("customers").over(Window.orderBy("order_month"))
    return monthly_sketches.select(
        "order_month",
        "active_days",
        F.hll_sketch_estimate("customers").alias("approx_customers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
    )
