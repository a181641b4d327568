"""Orders job: append batches to bronze, rebuild silver, run the quality gate and publish gold."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.models import orders
from smeltery.operators.quality import enforce_quality_gate
from smeltery.plans.runs import Run
from smeltery.session import run_in_parallel, materialize, repartition_to_cores
from smeltery.sources.inputs import has_input, read_input
from smeltery.sources.order_batches import cast_order_batches, unreadable_order_times
from smeltery.tables.declared import (
    BRONZE_ORDERS,
    GOLD_ORDER_KPIS,
    QUARANTINED_ORDERS,
    SILVER_ORDERS,
    UNREADABLE_ORDER_TIMES,
)
from smeltery.tables.lake import Lake

log = logging.getLogger(__name__)

# Run IDs cannot start with an underscore, so no run can overwrite this partition.
HISTORY_LOAD = "_history"


def run_orders_job(lake: Lake, input_dir: str, run: Run | None = None) -> DataFrame:
    """Load the ``order_batches`` input and return the new KPIs, highest revenue first.

    If the input directory contains ``bronze_orders``, the first run seeds bronze with those rows.
    A failed quality gate raises ``QualityGateError``, leaving silver updated and gold unchanged.
    """
    run = run or Run()
    batches = read_input(lake.spark, input_dir, "order_batches")
    lake.ensure(BRONZE_ORDERS, SILVER_ORDERS, GOLD_ORDER_KPIS)
    if has_input(lake.spark, input_dir, "bronze_orders"):
        load_history(lake, read_input(lake.spark, input_dir, "bronze_orders"))
    run.execute(
        lake,
        "orders",
        {
            "bronze": lambda: load_batches(lake, batches, run.id),
            "silver": lambda: build_silver(lake, lake.read(BRONZE_ORDERS)),
            "gate": lambda: check_silver(lake),
            "gold": lambda: publish_gold(lake),
        },
    )
    return orders.sort_by_revenue(lake.read(GOLD_ORDER_KPIS))


def rebuild_from_bronze(lake: Lake) -> DataFrame:
    """Rebuild and validate silver, then publish gold, without ingesting (e.g. after a recovery)."""
    build_silver(lake, lake.read(BRONZE_ORDERS))
    check_silver(lake)
    return orders.sort_by_revenue(publish_gold(lake))


def load_history(lake: Lake, history: DataFrame) -> None:
    """Seed bronze with historical orders. Runs once per lake."""
    steps = {
        "bronze": lambda: lake.put_partition(
            BRONZE_ORDERS, HISTORY_LOAD, repartition_to_cores(history)
        )
    }
    Run("once").execute(lake, "order-history", steps)


def load_batches(lake: Lake, batches: DataFrame, load_id: str) -> int:
    """Write one load to bronze, audit unparseable timestamps and return the bronze row count."""
    typed_df = cast_order_batches(batches)
    unparseable_df = unreadable_order_times(batches)
    run_in_parallel(
        lake.spark,
        lambda: lake.put_partition(BRONZE_ORDERS, load_id, typed_df),
        lambda: lake.put_partition(UNREADABLE_ORDER_TIMES, load_id, unparseable_df),
    )
    row_count = lake.read(BRONZE_ORDERS).count()
    log.info("%s has %d rows after load %s", BRONZE_ORDERS, row_count, load_id)
    return row_count


def build_silver(lake: Lake, bronze: DataFrame) -> DataFrame:
    return lake.refresh(SILVER_ORDERS, orders.silver_orders(bronze))


def check_silver(lake: Lake) -> dict[str, int]:
    return enforce_quality_gate(
        lake.read(SILVER_ORDERS), orders.silver_checks(), str(SILVER_ORDERS)
    )


def publish_gold(lake: Lake) -> DataFrame:
    return lake.refresh(
        GOLD_ORDER_KPIS, orders.gold_financial_kpis(lake.read(SILVER_ORDERS))
    )


def publish_with_quarantine(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Quarantine orders with non-positive amounts and publish KPIs for the rest.

    Returns the KPIs with ``quarantined_orders`` per category, including fully quarantined ones.
    """
    latest_df = materialize(orders.latest_orders(bronze), "latest-orders")
    is_invalid = F.coalesce(F.col("amount") <= 0, F.lit(False))
    rejected_df = latest_df.where(is_invalid).withColumn("reason", F.lit("amount <= 0"))
    quarantined_df, _ = run_in_parallel(
        lake.spark,
        lambda: lake.refresh(QUARANTINED_ORDERS, rejected_df),
        lambda: lake.refresh(
            SILVER_ORDERS, orders.to_silver(latest_df.where(~is_invalid))
        ),
    )
    check_silver(lake)

    quarantine_counts = orders.clean_orders(quarantined_df).groupBy("category").count()
    return (
        publish_gold(lake)
        .unionByName(quarantine_counts, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.zeroifnull(F.max("total_orders")).alias("total_orders"),
            F.zeroifnull(F.max("successful_orders")).alias("successful_orders"),
            F.max("total_revenue").alias("total_revenue"),
            F.max("avg_order_value").alias("avg_order_value"),
            F.zeroifnull(F.max("count")).alias("quarantined_orders"),
        )
    )
