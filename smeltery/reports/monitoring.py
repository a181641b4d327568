"""Order feed monitoring reports based on the bronze load history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_upper
from smeltery.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from smeltery.models.orders import ARRIVAL_ORDER, clean_orders, latest_orders
from smeltery.operators.combine import null_safe_join
from smeltery.operators.dedup import dedup_earliest
from smeltery.operators.ordered import (
    LARGE_GROUP_ROWS,
    RangePartitionedGroups,
    histogram,
    middle_values,
)
from smeltery.schemas import ORDER_STATE
from smeltery.session import materialize


def duplicate_order_keys(bronze: DataFrame) -> DataFrame:
    """Return order ids duplicated in bronze, with their load and distinct state counts.

    A single state indicates a simple redelivery. ``latest_is_tied`` flags orders whose latest load
    contains multiple states, so the ingestion timestamp alone cannot identify the current one.
    """
    records = bronze.select("order_id", "ingested_at", F.lit(False).alias("is_state"))
    # Attribute each distinct state to the latest load that contains it.
    distinct_states = (
        bronze.groupBy(*ORDER_STATE.names)
        .agg(F.max("ingested_at").alias("ingested_at"))
        .select("order_id", "ingested_at", F.lit(True).alias("is_state"))
    )
    return (
        records.unionByName(distinct_states)
        .groupBy("order_id", "ingested_at")
        .agg(
            F.count_if(~F.col("is_state")).alias("rows"),
            F.count_if("is_state").alias("states"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("load_count"),
            F.sum("states").alias("state_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            (F.max_by("states", "ingested_at") > 1).alias("latest_is_tied"),
        )
        .where(F.col("row_count") > 1)
    )


def orders_gate_history(bronze: DataFrame) -> DataFrame:
    """Report, per load, whether the orders quality gate would have passed and how fresh gold was.

    Instead of rebuilding silver for every load, this takes a running sum of deltas: +1 when an
    order becomes invalid and -1 when it is corrected. In both windows, each partition has at most
    one row per load.
    """
    is_invalid = F.when(F.col("amount") <= 0, 1).otherwise(0)
    order_states = bronze.groupBy("order_id", "ingested_at").agg(
        F.count("*").alias("rows"), F.max_by(is_invalid, "record_id").alias("bad")
    )
    was_invalid = F.lag("bad").over(
        Window.partitionBy("order_id").orderBy("ingested_at")
    )
    load_deltas = (
        order_states.withColumn("was_bad", was_invalid)
        .groupBy("ingested_at")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            F.count_if(F.isnull("was_bad")).alias("silver_rows"),
            F.sum(F.col("bad") - F.zeroifnull("was_bad")).alias("nonpositive_amounts"),
        )
    )
    running_window = Window.orderBy("ingested_at")
    count_cols = ("bronze_rows", "silver_rows", "nonpositive_amounts")
    return (
        load_deltas.withColumns(
            {name: F.sum(name).over(running_window) for name in count_cols}
        )
        .withColumn("passed", F.col("nonpositive_amounts") == 0)
        .withColumn(
            "gold_as_of",
            F.max(F.when(F.col("passed"), F.col("ingested_at"))).over(running_window),
        )
    )


def order_load_lateness(bronze: DataFrame) -> DataFrame:
    """Report the ingestion latency of new orders, in seconds, per UTC load date."""
    earliest_records = dedup_earliest(
        bronze.where(F.isnotnull("order_id")), ["order_id"], ARRIVAL_ORDER
    )
    delays = earliest_records.select(
        utc_date("ingested_at").alias("load_date"),
        micros_between("order_timestamp", "ingested_at").alias("delay"),
    )
    delay_counts = histogram(delays, ["load_date"], "delay")
    delay = F.col("delay")
    conditions = {
        "undated_orders": F.isnull(delay),
        "future_orders": delay < 0,
        "late_orders": delay > MICROS_PER_DAY,
    }
    daily_stats = delay_counts.rows.groupBy("load_date").agg(
        F.sum("count").alias("new_orders"),
        *(
            F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        (F.max(F.when(delay >= 0, delay)) / MICROS_PER_SECOND).alias("max_delay"),
    )
    median = (F.col("lower_middle") + F.col("upper_middle")) / (2 * MICROS_PER_SECOND)
    return daily_stats.join(
        middle_values(delay_counts.where(delay >= 0)), "load_date", "left"
    ).select(
        "load_date",
        "new_orders",
        *conditions,
        median.alias("median_delay"),
        "max_delay",
    )


def order_amount_outliers(bronze: DataFrame, max_ratio: float = 20) -> DataFrame:
    """Find orders that pass the quality gate but exceed ``max_ratio`` times the exact category median."""
    orders = clean_orders(latest_orders(bronze)).where(F.col("amount") > 0)
    orders = materialize(
        orders.select("order_id", "category", "amount"), "priced-orders"
    )
    medians = middle_values(histogram(orders, ["category"], "amount")).select(
        "category", F.col("lower_middle").alias("category_median")
    )
    return (
        null_safe_join(orders, materialize(medians, "medians"), ["category"])
        .withColumn("ratio", F.col("amount") / F.col("category_median"))
        .where(F.col("ratio") > max_ratio)
    )


def order_status_transitions(
    bronze: DataFrame, large_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return the frequency, order count and average elapsed hours of each status transition.

    A backward transition, such as COMPLETED to PENDING, means a stale state overwrote a newer one.
    """
    statuses = bronze.where((F.col("order_id") != "") & F.isnotnull("status")).select(
        "order_id", *ARRIVAL_ORDER, normalize_upper("status").alias("to_status")
    )
    statuses = materialize(statuses.distinct(), "order-states")
    status_changes = (
        RangePartitionedGroups.cut_large(
            statuses, ["order_id"], ARRIVAL_ORDER, large_rows
        )
        .with_previous("from_status", F.col("to_status"))
        .where(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .with_previous("since", F.col("ingested_at"))
    )
    elapsed_micros = micros_between("since", "ingested_at")
    return (
        status_changes.rows.where(F.isnotnull("from_status"))
        .groupBy("from_status", "to_status", "order_id")
        .agg(F.count("*").alias("transitions"), F.sum(elapsed_micros).alias("micros"))
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("transitions").alias("transitions"),
            F.count("*").alias("order_count"),
            F.sum(F.col("micros").cast("decimal(20, 0)"))
            .cast("double")
            .alias("micros"),
        )
        .withColumn(
            "avg_hours", F.col("micros") / F.col("transitions") / MICROS_PER_HOUR
        )
        .drop("micros")
    )
