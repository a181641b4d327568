"""Registry of streaming jobs, mapping each job name to its input and micro-batch handler."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.access.rules import rule_set
from smeltery.models.sheets import is_valid_order
from smeltery.plans.incremental import (
    IncrementalBronzeOrders,
    IncrementalOrderKpis,
    IncrementalSheetKpis,
    IncrementalSilverOrders,
    IncrementalUsersSummary,
)
from smeltery.schemas import INPUTS, LOGGED_ORDER
from smeltery.sources.folders import list_skipped_files, read_visible_files
from smeltery.sources.inputs import input_path, read_input
from smeltery.sources.payloads import PAGE_SUFFIX, files_as_pages
from smeltery.sources.workbooks import WORKBOOK_SUFFIX, files_as_uploads
from smeltery.streaming.denials import DenialBurstDetector
from smeltery.streaming.follow import BatchHandler, follow, read_landing_stream
from smeltery.streaming.replica import LogReplica
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table

log = logging.getLogger(__name__)

ORDERS_REPLICA = Table("bronze", "orders_replica", LOGGED_ORDER)


class StreamingJob(NamedTuple):
    input_name: str
    open: Callable[[Lake, str], BatchHandler]


def _create_denial_burst_handler(lake: Lake, input_dir: str) -> BatchHandler:
    rules_df = rule_set(read_input(lake.spark, input_dir, "access_rules"))
    return partial(DenialBurstDetector(lake).apply, rules=rules_df)


STREAMING_JOBS = {
    "bronze-orders": StreamingJob(
        "order_batches", lambda lake, _: IncrementalBronzeOrders(lake).apply
    ),
    "silver-orders": StreamingJob(
        "bronze_orders", lambda lake, _: IncrementalSilverOrders(lake).apply
    ),
    "order-kpis": StreamingJob(
        "bronze_orders", lambda lake, _: IncrementalOrderKpis(lake).apply
    ),
    "workbooks": StreamingJob(
        "workbook_files", lambda lake, _: IncrementalSheetKpis(lake).apply
    ),
    "users": StreamingJob(
        "user_payloads", lambda lake, _: IncrementalUsersSummary(lake).apply
    ),
    "replica": StreamingJob(
        "order_log", lambda lake, _: LogReplica(lake, ORDERS_REPLICA).apply
    ),
    "denials": StreamingJob("access_requests", _create_denial_burst_handler),
}

# Readers for the batched tables that these jobs maintain. Their gold tables are plain tables.
LIVE_TABLES: dict[str, Callable[[Lake], DataFrame]] = {
    "bronze.live_orders": lambda lake: IncrementalBronzeOrders(lake).bronze.read(),
    "bronze.live_excel_orders": lambda lake: IncrementalSheetKpis(lake).bronze.rows(),
    "bronze.live_city_users": lambda lake: IncrementalUsersSummary(lake).bronze.rows(),
    "bronze.orders_replica": lambda lake: LogReplica(lake, ORDERS_REPLICA).read(),
    "silver.live_orders": lambda lake: IncrementalSilverOrders(lake).silver.read(),
    "silver.live_kpi_orders": lambda lake: IncrementalOrderKpis(lake).silver.read(),
    "silver.live_excel_orders": lambda lake: IncrementalSheetKpis(lake)
    .silver.read()
    .where(is_valid_order()),
    "silver.live_city_users": lambda lake: IncrementalUsersSummary(lake).silver.read(),
    "audit.live_unreadable_order_times": lambda lake: IncrementalBronzeOrders(
        lake
    ).unreadable.read(),
    "audit.live_rejected_workbooks": lambda lake: IncrementalSheetKpis(
        lake
    ).rejected.rows(),
    "audit.live_city_users_rejected_pages": lambda lake: IncrementalUsersSummary(
        lake
    ).rejected.rows(),
    "audit.denial_alerts": lambda lake: DenialBurstDetector(lake).alerts.read(),
}

_RAW_FILE_SOURCES = {
    "workbook_files": (WORKBOOK_SUFFIX, files_as_uploads),
    "user_payloads": (PAGE_SUFFIX, files_as_pages),
}


def start_streaming_job(
    lake: Lake,
    input_dir: str,
    job_name: str,
    interval: str | None = None,
    max_files: int | None = None,
    folder: str | None = None,
) -> StreamingQuery:
    """Stream the files that land in a job's input, or the .xlsx or .json files in ``folder``.

    The checkpoint is stored in the lake, so a restarted job resumes where it stopped.
    """
    job = STREAMING_JOBS[job_name]
    reader = lake.spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folder is None:
        landing_path = input_path(input_dir, job.input_name)
        stream_df = read_landing_stream(reader, landing_path, INPUTS[job.input_name])
    elif job.input_name in _RAW_FILE_SOURCES:
        suffix, convert_files = _RAW_FILE_SOURCES[job.input_name]
        for file in list_skipped_files(lake.spark, folder, suffix).toLocalIterator():
            log.warning(
                "%s is empty or hidden, so the stream does not load it", file.path
            )
        stream_df = convert_files(read_visible_files(reader, folder, suffix))
    else:
        raise ValueError(
            f"the {job_name} job reads only Parquet files, not a folder of raw ones"
        )
    return follow(
        stream_df,
        job.open(lake, input_dir),
        lake.location("_checkpoints", job_name),
        interval,
    )
