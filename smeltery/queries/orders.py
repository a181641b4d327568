"""Web order queries, from batch ingestion to revenue KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.money import money_total
from smeltery.functions.times import midnight
from smeltery.models import orders as model
from smeltery.plans import orders as job
from smeltery.plans.incremental import IncrementalOrderKpis, IncrementalSilverOrders
from smeltery.plans.runs import Run, gate_may_fail
from smeltery.queries import sql_parts as sql
from smeltery.session import create_literal_df
from smeltery.sources.inputs import read_input
from smeltery.sources.order_batches import as_batch, cast_order_batches
from smeltery.tables.declared import (
    BRONZE_ORDERS,
    GOLD_ORDER_KPIS,
    LOAD_ID,
    SILVER_ORDERS,
)
from smeltery.tables.lake import Lake

FIRST_RUN_CUTOFF = midnight("2026-09-01")
FIRST_INCREMENT_CUTOFF = midnight("2026-10-15")


def orders_to_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the orders job and return KPIs sorted by revenue; empty if the quality gate fails."""
    lake = Lake.scratch(spark)
    with gate_may_fail():
        job.run_orders_job(lake, input_dir)
    return model.sort_by_revenue(lake.read(GOLD_ORDER_KPIS))


ORDERS_TO_GOLD_SQL = f"""
    WITH silver AS {sql.orders(sql.ALL_ORDER_ROWS)}
    FROM ({sql.order_kpis("silver")}) WHERE NOT EXISTS (FROM silver WHERE amount <= 0)"""


def ingest_order_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast pending order records, append them to an empty bronze table and read it back."""
    lake = Lake.scratch(spark)
    job.load_batches(lake, read_input(spark, input_dir, "order_batches"), Run().id)
    return lake.read(BRONZE_ORDERS).drop(LOAD_ID)


INGEST_ORDER_BATCHES_SQL = f"FROM {sql.TYPED_BATCHES}"


def order_records_as_one_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast pending order records as a single batch, using this run's time as the ingestion time."""
    return cast_order_batches(as_batch(read_input(spark, input_dir, "order_batches")))


ORDER_RECORDS_AS_ONE_BATCH_SQL = (
    f"SELECT * EXCLUDE ingested_at FROM {sql.TYPED_BATCHES}"
)


def silver_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild silver with the cleaned latest state of each order, and read it back."""
    return job.build_silver(
        Lake.scratch(spark), read_input(spark, input_dir, "bronze_orders")
    )


SILVER_ORDERS_SQL = f"SELECT {sql.CLEAN_ORDER_COLUMNS} FROM {sql.orders()}"


def gold_financial_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute revenue KPIs for ingested orders, without a quality gate or table writes."""
    silver = model.silver_orders(read_input(spark, input_dir, "bronze_orders"))
    return model.gold_financial_kpis(silver).drop("last_calculated_at")


GOLD_FINANCIAL_KPIS_SQL = sql.order_kpis(sql.orders())


def revenue_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the revenue KPIs sorted for display, highest revenue first."""
    return model.sort_by_revenue(gold_financial_kpis(spark, input_dir))


REVENUE_REPORT_SQL = f"{GOLD_FINANCIAL_KPIS_SQL} ORDER BY total_revenue DESC NULLS LAST"


def orders_restart_after_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stop the orders job after bronze, resume it, rerun it, and report table totals per phase.

    Resuming does not reload data. The rerun does, adding duplicates to bronze but not to silver
    or gold.
    """
    lake, first_run_id = Lake.scratch(spark), Run().id
    phases = {
        "stopped": Run(first_run_id, stop_after="bronze"),
        "resumed": Run(first_run_id),
        "rerun": Run(),
    }
    rows = []
    for phase, run in phases.items():
        with gate_may_fail():
            job.run_orders_job(lake, input_dir, run)
        gold_totals = (
            lake.read(GOLD_ORDER_KPIS)
            .agg(F.count("*"), money_total("total_revenue"))
            .first()
        )
        row_counts = (
            lake.read(table).count() for table in (BRONZE_ORDERS, SILVER_ORDERS)
        )
        rows.append((phase, *row_counts, *gold_totals))
    return create_literal_df(
        spark,
        rows,
        "phase string, bronze_rows bigint, silver_rows bigint, gold_rows bigint,"
        " gold_revenue double",
    )


ORDERS_RESTART_AFTER_STOP_SQL = f"""
    WITH gold AS ({ORDERS_TO_GOLD_SQL})
    SELECT phase,
        (SELECT count(*) FROM bronze_orders) + loads * (SELECT count(*) FROM order_batches)
            AS bronze_rows,
        finished * (SELECT count(*) FROM {sql.orders(sql.ALL_ORDER_ROWS)}) AS silver_rows,
        finished * (SELECT count(*) FROM gold) AS gold_rows,
        finished * (SELECT {sql.money_sum_or_zero("total_revenue")} FROM gold) AS gold_revenue
    FROM (VALUES ('stopped', 1, 0), ('resumed', 1, 1), ('rerun', 2, 1)) t(phase, loads, finished)"""


def orders_gate_keeps_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild the layers twice as bronze grows. A failed quality gate leaves gold unchanged."""
    lake = Lake.scratch(spark)
    bronze = read_input(spark, input_dir, "bronze_orders")
    rows = []
    for run_number, run_input in enumerate(
        [bronze.where(F.col("ingested_at") < FIRST_RUN_CUTOFF), bronze], 1
    ):
        silver_count = job.build_silver(lake, run_input).count()
        with gate_may_fail() as violations:
            job.check_silver(lake)
            job.publish_gold(lake)
        agg_exprs = F.zeroifnull(F.sum("total_orders")), money_total("total_revenue")
        gold_totals = lake.read(GOLD_ORDER_KPIS).agg(*agg_exprs).first()
        violation_counts = violations["nonpositive_amounts"], violations["repeated_ids"]
        rows.append(
            (run_number, silver_count, *violation_counts, not violations, *gold_totals)
        )
    return create_literal_df(
        spark,
        rows,
        "run int, silver_rows bigint, nonpositive_amounts bigint, repeated_ids bigint,"
        " passed boolean, gold_orders bigint, gold_revenue double",
    )


_FIRST_RUN_ROWS = f"(FROM bronze_orders WHERE ingested_at < {sql.timestamp_literal(FIRST_RUN_CUTOFF)})"
_RUN_METRICS = f"count(*) AS orders, count(*) FILTER (amount <= 0) AS bad, {sql.REVENUE} AS revenue"
ORDERS_GATE_KEEPS_GOLD_SQL = f"""
    WITH runs AS (
        SELECT 1 AS run, {_RUN_METRICS} FROM {sql.orders(_FIRST_RUN_ROWS)}
        UNION ALL SELECT 2, {_RUN_METRICS} FROM {sql.orders()})
    SELECT run, orders AS silver_rows, bad AS nonpositive_amounts,
        CAST(0 AS BIGINT) AS repeated_ids, bad = 0 AS passed,
        coalesce(last_value(if(bad = 0, orders, NULL) IGNORE NULLS) OVER so_far, 0) AS gold_orders,
        coalesce(last_value(if(bad = 0, revenue, NULL) IGNORE NULLS) OVER so_far, 0) AS gold_revenue
    FROM runs WINDOW so_far AS (ORDER BY run)"""


def orders_quarantine_to_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write invalid orders to a quarantine table and publish revenue KPIs from the rest."""
    bronze = read_input(spark, input_dir, "bronze_orders")
    return job.publish_with_quarantine(Lake.scratch(spark), bronze)


ORDERS_QUARANTINE_TO_GOLD_SQL = f"""
    SELECT accepted.*, every.total_orders - accepted.total_orders AS quarantined_orders
    FROM ({sql.order_kpis(sql.orders(), counted="coalesce(amount > 0, true)")}) accepted
    JOIN ({GOLD_FINANCIAL_KPIS_SQL}) every
        ON accepted.category IS NOT DISTINCT FROM every.category"""


def silver_orders_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert pending batches into the silver table, and return each order's merge action."""
    incremental_silver = IncrementalSilverOrders(Lake.scratch(spark))
    incremental_silver.apply("history", read_input(spark, input_dir, "bronze_orders"))
    incremental_silver.apply(
        "batches", cast_order_batches(read_input(spark, input_dir, "order_batches"))
    )
    return incremental_silver.merge_actions("batches")


_TAGGED_ROWS = f"""(
    SELECT *, bool_and(is_batch) OVER (PARTITION BY order_id) AS only_batches
    FROM (SELECT *, false AS is_batch FROM bronze_orders
        UNION ALL SELECT *, true FROM {sql.TYPED_BATCHES}))"""
SILVER_ORDERS_UPSERT_SQL = f"""
    SELECT {sql.CLEAN_ORDER_COLUMNS}, ingested_at,
        CASE WHEN only_batches THEN 'inserted' WHEN is_batch THEN 'updated' ELSE 'kept' END
            AS merge_action
    FROM {sql.orders(_TAGGED_ROWS)}"""


def gold_kpis_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the revenue KPIs, then apply two incremental updates using only the changed orders."""
    lake = Lake.scratch(spark)
    incremental_kpis = IncrementalOrderKpis(lake)
    incremental_kpis.apply("history", read_input(spark, input_dir, "bronze_orders"))
    batches = cast_order_batches(read_input(spark, input_dir, "order_batches"))
    is_before_cutoff = F.col("ingested_at") < FIRST_INCREMENT_CUTOFF
    incremental_kpis.apply("first", batches.where(is_before_cutoff))
    incremental_kpis.apply("second", batches.where(~is_before_cutoff))
    return lake.read(incremental_kpis.GOLD)


GOLD_KPIS_INCREMENTAL_SQL = sql.order_kpis(sql.orders(sql.ALL_ORDER_ROWS))
