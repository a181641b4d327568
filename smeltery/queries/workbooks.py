"""Workbook pipeline queries, from raw uploads to sales KPIs.

SQL cannot parse workbooks, so the statements here use two additional views: ``workbook_rows``
(typed rows with their source file, row number and upload time) and ``workbook_outcomes``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.combine import union_all
from smeltery.plans import sheets as job
from smeltery.plans.runs import Run, gate_may_fail
from smeltery.queries import sql_parts as sql
from smeltery.queries.history import DELETED_CATEGORY
from smeltery.session import materialize
from smeltery.sources.workbooks import load_report, read_workbooks
from smeltery.tables.declared import BRONZE_SHEETS, GOLD_SHEET_KPIS
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table

WORKBOOK_SILVER = sql.sheet_silver("workbook_rows", "uploaded_at")


def ingest_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh bronze with the typed rows of every loadable workbook, and read it back."""
    uploads = read_workbooks(spark, input_dir)
    return job.load_workbooks(Lake.scratch(spark), uploads, Run().id).drop(
        "uploaded_at"
    )


INGEST_WORKBOOKS_SQL = "SELECT * EXCLUDE uploaded_at FROM workbook_rows"


def workbook_load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write an audit report of corrupt files, missing headers or amounts, and duplicate uploads."""
    report = load_report(read_workbooks(spark, input_dir))
    return Lake.scratch(spark).replace(Table("audit", "workbook_load_report"), report)


WORKBOOK_LOAD_REPORT_SQL = """
    SELECT file_path, outcome, coalesce(row_count, 0) AS row_count,
        coalesce(null_amounts, 0) AS null_amounts,
        nullif(first(file_path) OVER (PARTITION BY file_bytes ORDER BY uploaded_at, file_path),
            file_path) AS copy_of
    FROM workbook_files JOIN workbook_outcomes USING (file_path)
    LEFT JOIN (
        SELECT file_path, count(*) AS row_count, count(*) - count(amount) AS null_amounts
        FROM workbook_rows GROUP BY file_path) USING (file_path)"""


def workbooks_to_gold_direct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the two-step spreadsheet job, which publishes KPIs directly from uncleaned rows."""
    return job.run_direct_job(Lake.scratch(spark), input_dir)


WORKBOOKS_TO_GOLD_DIRECT_SQL = sql.sheet_kpis("workbook_rows")


def workbooks_to_gold_gated(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the four-step spreadsheet job and return its KPIs, or no rows if the quality gate fails."""
    lake = Lake.scratch(spark)
    with gate_may_fail():
        job.run_gated_job(lake, input_dir)
    return lake.read(GOLD_SHEET_KPIS)


WORKBOOKS_TO_GOLD_GATED_SQL = f"""
    WITH silver AS {WORKBOOK_SILVER}
    FROM ({sql.sheet_kpis("silver")})
    WHERE ({sql.repeated("silver", "order_id")}) = 0
        AND NOT EXISTS (FROM silver WHERE {sql.IS_INVALID_SHEET_DATE})"""


def workbooks_recovery_to_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the job, delete a category and restore it, reporting per-layer metrics at each stage."""
    lake = Lake.scratch(spark)
    is_deleted_category = F.col("category") == DELETED_CATEGORY
    with gate_may_fail():
        job.run_gated_job(lake, input_dir)
    bronze = lake.history(BRONZE_SHEETS)
    stage_metrics = []

    def record_metrics(stage: str) -> None:
        metrics = job.compare_layers_by_category(lake).select(
            F.lit(stage).alias("stage"), "*"
        )
        stage_metrics.append(materialize(metrics, stage))

    record_metrics("loaded")
    delete_result = bronze.delete_where(is_deleted_category)
    job.run_models(lake, lake.read(BRONZE_SHEETS))
    record_metrics("damaged")
    if delete_result.deleted_rows:
        bronze.restore_rows(bronze.snapshot_before_last(), is_deleted_category)
    job.run_models(lake, lake.read(BRONZE_SHEETS))
    record_metrics("restored")
    return union_all(stage_metrics)


def _stage_summary_sql(stage: str, bronze_sql: str, gold_sql: str | None = None) -> str:
    silver_sql = sql.sheet_silver(bronze_sql, "uploaded_at")
    return f"""
        SELECT '{stage}' AS stage, category, count(in_bronze) AS bronze_rows,
            count(in_silver) AS silver_rows, coalesce(max(total_orders), 0) AS gold_orders,
            coalesce(max(total_sales), 0) AS gold_sales
        FROM (SELECT {sql.trim("category")} AS category, 1 AS in_bronze FROM {bronze_sql}
            UNION ALL BY NAME SELECT category, 1 AS in_silver FROM {silver_sql}
            UNION ALL BY NAME FROM ({gold_sql or sql.sheet_kpis(silver_sql)}))
        GROUP BY category"""


_ROWS_AFTER_DELETE_SQL = (
    f"(FROM workbook_rows WHERE category IS DISTINCT FROM '{DELETED_CATEGORY}')"
)
WORKBOOKS_RECOVERY_TO_GOLD_SQL = " UNION ALL ".join(
    [
        _stage_summary_sql("loaded", "workbook_rows", WORKBOOKS_TO_GOLD_GATED_SQL),
        _stage_summary_sql("damaged", _ROWS_AFTER_DELETE_SQL),
        _stage_summary_sql("restored", "workbook_rows"),
    ]
)
