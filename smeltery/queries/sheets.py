"""Queries over ingested spreadsheet orders, from bronze rows to sales KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.money import money_total
from smeltery.functions.text import folder_key
from smeltery.functions.times import midnight
from smeltery.models import sheets as model
from smeltery.plans import sheets as job
from smeltery.queries import sql_parts as sql
from smeltery.session import materialize
from smeltery.sources.inputs import read_sheet_history
from smeltery.tables.declared import CLEAN_SHEET_ORDER, SILVER_SHEETS
from smeltery.tables.lake import Lake

RELOAD_FROM = midnight("2026-09-01")


def silver_sheet_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild and return silver, keeping each order's latest record if its amount is positive."""
    lake = Lake.scratch(spark)
    silver_df = job.build_silver(lake, read_sheet_history(spark, input_dir))
    job.report_unreadable_dates(lake, silver_df)
    return silver_df.select(*CLEAN_SHEET_ORDER.names)


SILVER_SHEET_ORDERS_SQL = f"""
    SELECT order_id, customer_name, category, amount, {sql.SHEET_DATE} AS order_date, city
    FROM {sql.sheet_silver()}"""


def sheet_models_to_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild silver and the sales KPIs without a quality gate, and return the stored KPIs."""
    return job.run_models(Lake.scratch(spark), read_sheet_history(spark, input_dir))


SHEET_MODELS_TO_GOLD_SQL = sql.sheet_kpis(sql.sheet_silver())


def raw_sheet_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute sales KPIs directly from bronze, including duplicates and negative amounts."""
    return model.gold_sales_kpis(read_sheet_history(spark, input_dir)).drop(
        "calculated_at"
    )


RAW_SHEET_KPIS_SQL = sql.sheet_kpis("sheet_orders")


def silver_sheet_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write silver partitioned by city, then aggregate the stored orders and sales by city."""
    bronze_df = read_sheet_history(spark, input_dir)
    silver_df = job.build_silver(Lake.scratch(spark), bronze_df)
    return silver_df.groupBy("city").agg(
        F.count("*").alias("order_count"), money_total("amount").alias("total_sales")
    )


SILVER_SHEET_BY_CITY_SQL = f"""
    SELECT city, count(*) AS order_count, {sql.money_sum("amount")} AS total_sales
    FROM {sql.sheet_silver()} GROUP BY city"""


def sheet_partition_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load new rows into silver incrementally and report which city partitions were rewritten."""
    lake = Lake.scratch(spark)
    bronze_df = read_sheet_history(spark, input_dir)
    is_new = F.col("ingested_at") >= RELOAD_FROM
    old_silver_df = job.build_silver(lake, bronze_df.where(~is_new))
    old_counts_df = materialize(old_silver_df.groupBy("city").count(), "old-cities")
    rewritten_partitions_df = job.reload_cities(lake, bronze_df.where(is_new))
    return (
        lake.read(SILVER_SHEETS)
        .unionByName(old_counts_df, allowMissingColumns=True)
        .groupBy("city")
        .agg(
            F.zeroifnull(F.sum("count")).alias("old_orders"),
            F.count("amount").alias("new_orders"),
            money_total("amount").alias("new_sales"),
        )
        .join(rewritten_partitions_df, folder_key("city") == F.col("city_key"), "left")
        .withColumn("rewritten", F.isnotnull("city_key"))
        .drop("city_key")
    )


_OLD_ROWS = (
    f"(FROM sheet_orders WHERE ingested_at < {sql.timestamp_literal(RELOAD_FROM)})"
)
SHEET_PARTITION_RELOAD_SQL = f"""
    SELECT city, count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
        {sql.money_sum_or_zero("CASE WHEN is_new THEN amount END")} AS new_sales,
        count(*) <> 2 * count(DISTINCT (ingested_at, file_path, sheet_row)) AS rewritten
    FROM (SELECT *, false AS is_new FROM {sql.sheet_silver(_OLD_ROWS)}
        UNION ALL SELECT *, true FROM {sql.sheet_silver()})
    GROUP BY city"""
