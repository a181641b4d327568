"""Run the orders, spreadsheet and users jobs in parallel."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.combine import union_all
from smeltery.operators.quality import QualityGateError
from smeltery.plans.orders import run_orders_job
from smeltery.plans.runs import Run
from smeltery.plans.sheets import run_gated_job
from smeltery.plans.users import run_users_job
from smeltery.schemas import STRING, columns
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.tables.declared import load_partitioned_table
from smeltery.tables.lake import Lake
from smeltery.tables.plain import DATA_LAYERS

log = logging.getLogger(__name__)

JOBS = {"orders": run_orders_job, "workbooks": run_gated_job, "users": run_users_job}

PUBLISHED = "published"
GATE_FAILED = "gate_failed"
_OUTCOME_SCHEMA = columns(job=STRING, outcome=STRING, detail=STRING)
JOB_OUTCOMES = load_partitioned_table("audit", "job_outcomes", _OUTCOME_SCHEMA)


def refresh_all(lake: Lake, input_dir: str, run: Run | None = None) -> DataFrame:
    """Run the three jobs in parallel, since they share no tables, and return their outcomes.

    A failed quality gate blocks only that job's gold table. Any other error is raised after the
    remaining jobs finish.
    """
    run = run or Run()

    def run_job(name: str) -> tuple[str, str, str | None]:
        try:
            JOBS[name](lake, input_dir, run)
        except QualityGateError as error:
            log.error("%s", error)
            return name, GATE_FAILED, str(error)
        return name, PUBLISHED, None

    results = run_in_parallel(lake.spark, *(partial(run_job, name) for name in JOBS))
    outcomes = create_literal_df(lake.spark, results, _OUTCOME_SCHEMA)
    lake.put_partition(JOB_OUTCOMES, run.id, outcomes)
    return outcomes


def count_table_rows(lake: Lake) -> DataFrame:
    """Return ``(layer, table_name, row_count)`` for every bronze, silver and gold table."""
    empty_df = create_literal_df(
        lake.spark, [], "layer string, table_name string, row_count bigint"
    )
    row_counts = (
        lake.read(table).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer in DATA_LAYERS
        for table in lake.tables(layer)
    )
    return union_all([empty_df, *row_counts])
