"""Streaming queries, each replaying a full input as a series of micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.access.rules import rule_set
from smeltery.plans.incremental import (
    IncrementalBronzeOrders,
    IncrementalOrderKpis,
    IncrementalSheetKpis,
    IncrementalSilverOrders,
    IncrementalUsersSummary,
)
from smeltery.queries import sql_parts as sql
from smeltery.queries.workbooks import WORKBOOK_SILVER
from smeltery.sources.inputs import read_input
from smeltery.streaming.denials import DenialBurstDetector
from smeltery.streaming.follow import replay
from smeltery.streaming.jobs import ORDERS_REPLICA
from smeltery.streaming.replica import LogReplica
from smeltery.tables.lake import Lake


def stream_orders_to_bronze(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream order records into bronze with exactly-once semantics."""
    pipeline = IncrementalBronzeOrders(Lake.scratch(spark))
    replay(spark, input_dir, "order_batches", pipeline.apply)
    return pipeline.bronze.read()


STREAM_ORDERS_TO_BRONZE_SQL = f"SELECT DISTINCT * FROM {sql.TYPED_BATCHES}"


def stream_silver_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maintain the latest cleaned state of each order as bronze rows arrive."""
    pipeline = IncrementalSilverOrders(Lake.scratch(spark))
    replay(spark, input_dir, "bronze_orders", pipeline.apply)
    return pipeline.silver.read().drop("record_id")


STREAM_SILVER_ORDERS_SQL = (
    f"SELECT {sql.CLEAN_ORDER_COLUMNS}, ingested_at FROM {sql.orders()}"
)


def stream_category_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally update revenue KPIs as orders are created, updated and cancelled."""
    lake = Lake.scratch(spark)
    replay(spark, input_dir, "bronze_orders", IncrementalOrderKpis(lake).apply)
    return lake.read(IncrementalOrderKpis.GOLD)


STREAM_CATEGORY_KPIS_SQL = sql.order_kpis(sql.orders())


def stream_workbook_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally update spreadsheet sales KPIs, parsing each uploaded workbook only once."""
    lake = Lake.scratch(spark)
    replay(spark, input_dir, "workbook_files", IncrementalSheetKpis(lake).apply)
    return lake.read(IncrementalSheetKpis.GOLD)


STREAM_WORKBOOK_UPLOADS_SQL = sql.sheet_kpis(WORKBOOK_SILVER)


def stream_users_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally update the per-city user summary as API pages arrive."""
    lake = Lake.scratch(spark)
    replay(spark, input_dir, "user_payloads", IncrementalUsersSummary(lake).apply)
    return lake.read(IncrementalUsersSummary.GOLD)


STREAM_USERS_SUMMARY_SQL = f"""
    SELECT {sql.CITY_COUNTS}, max(fetched_at) AS last_fetched_at
    FROM {sql.LATEST_PAGE_USERS} GROUP BY 1"""


def stream_log_replica(spark: SparkSession, input_dir: str) -> DataFrame:
    """Consume a table's change log to maintain a replica of its current rows."""
    replica = LogReplica(Lake.scratch(spark), ORDERS_REPLICA)
    replay(spark, input_dir, "order_log", replica.apply)
    return replica.read()


STREAM_LOG_REPLICA_SQL = f"FROM {sql.rows_as_of()}"


def stream_denial_bursts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Alert on accounts that are denied five times or more within a ten-minute window."""
    rules = rule_set(read_input(spark, input_dir, "access_rules"))
    detector = DenialBurstDetector(Lake.scratch(spark))
    replay(spark, input_dir, "access_requests", partial(detector.apply, rules=rules))
    return detector.alerts.read()


STREAM_DENIAL_BURSTS_SQL = f"""
    SELECT user_name, to_timestamp(floor(epoch(requested_at) / 600) * 600) AS window_start,
        count(*) FILTER (NOT allowed) AS denied_requests, count(*) AS requests
    FROM {sql.decisions()} GROUP BY 1, 2 HAVING denied_requests >= 5"""
