"""Lake storage operations: creating, writing, listing, querying and compacting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.functions.money import money_sum
from smeltery.functions.text import folder_key
from smeltery.functions.times import format_month, utc_date, utc_month
from smeltery.models import users
from smeltery.plans import orders, sheets
from smeltery.plans.refresh import refresh_all, count_table_rows
from smeltery.plans.script_queue import run_script_queue
from smeltery.plans.users import build_models
from smeltery.queries import sql_parts as sql
from smeltery.queries.orders import ORDERS_TO_GOLD_SQL
from smeltery.queries.users import USERS_TO_GOLD_SQL
from smeltery.queries.workbooks import WORKBOOKS_TO_GOLD_GATED_SQL, WORKBOOK_SILVER
from smeltery.schemas import STRING, columns
from smeltery.session import run_in_parallel, get_shuffle_partitions
from smeltery.sources.inputs import read_input, read_sheet_history
from smeltery.sources.order_batches import cast_order_batches
from smeltery.tables.declared import BRONZE_ORDERS, BRONZE_SHEETS, SILVER_USERS
from smeltery.tables.incremental import open_batched_table
from smeltery.tables.lake import Lake
from smeltery.tables.maintenance import compact_files, get_data_file_stats
from smeltery.tables.plain import PlainLake, Table
from smeltery.tables.versioned import VersionedTable

LOADED_USERS = Table("bronze", "raw_users", schemas.RAW_USERS)


def refresh_all_layers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the orders, spreadsheet and users jobs, and return each table's row count."""
    lake = Lake.scratch(spark)
    refresh_all(lake, input_dir)
    return count_table_rows(lake)


def _build_row_counts_sql(tables: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT split_part('{name}', '.', 1) AS layer, split_part('{name}', '.', 2) AS table_name,"
        f" count(*) AS row_count FROM {relation}"
        for name, relation in tables.items()
    )


REFRESH_ALL_LAYERS_SQL = _build_row_counts_sql(
    {
        "bronze.orders": sql.ALL_ORDER_ROWS,
        "bronze.excel_orders": "workbook_rows",
        "bronze.raw_users": sql.PAGE_USERS,
        "silver.orders_cleaned": sql.orders(sql.ALL_ORDER_ROWS),
        "silver.excel_orders_cleaned": WORKBOOK_SILVER,
        "silver.stg_users": sql.LATEST_PAGE_USERS,
        "gold.sales_financial_kpis": f"({ORDERS_TO_GOLD_SQL})",
        "gold.excel_sales_kpis": f"({WORKBOOKS_TO_GOLD_GATED_SQL})",
        "gold.dim_users_summary": f"({USERS_TO_GOLD_SQL})",
    }
)


def layer_sql_scripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the layers from ingested data, run user SQL scripts and return each script's result."""
    lake = Lake.scratch(spark)
    sheet_orders_df = read_sheet_history(spark, input_dir)
    raw_users_df, order_log_df = (
        read_input(spark, input_dir, n) for n in ("raw_users", "order_log")
    )

    def build_orders() -> None:
        orders.load_history(lake, read_input(spark, input_dir, "bronze_orders"))
        orders.build_silver(lake, lake.read(BRONZE_ORDERS))
        orders.publish_gold(lake)

    run_in_parallel(
        spark,
        build_orders,
        lambda: sheets.run_models(lake, lake.refresh(BRONZE_SHEETS, sheet_orders_df)),
        lambda: build_models(lake, lake.refresh(LOADED_USERS, raw_users_df)),
        lambda: VersionedTable.from_log(
            lake, Table("bronze", "logged_orders"), order_log_df
        ),
    )
    return run_script_queue(lake, read_input(spark, input_dir, "sql_scripts"))


def table_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write web orders partitioned by load month and aggregate file statistics per partition."""
    lake = PlainLake.scratch(spark)
    schema = columns(schemas.BRONZE_ORDERS, load_month=STRING)
    table = Table("bronze", "orders", schema, partition_by="load_month")
    df = read_input(spark, input_dir, "bronze_orders")
    stored_df = lake.refresh(
        table, df.withColumn("load_month", utc_month("ingested_at"))
    )
    min_max_aggs = F.min("ingested_at").alias("first_load"), F.max("ingested_at").alias(
        "last_load"
    )
    file_stats_df = get_data_file_stats(stored_df, *min_max_aggs, by="load_month")
    audit_df = lake.replace(Table("audit", "order_files"), file_stats_df)
    return audit_df.groupBy("load_month").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_load").alias("min_ingested_at"),
        F.max("last_load").alias("max_ingested_at"),
        F.count("*").alias("file_count"),
        F.sum("file_bytes").alias("total_bytes"),
    )


TABLE_FILES_SQL = f"""
    SELECT {sql.utc_month("ingested_at")} AS load_month, count(*) AS row_count,
        min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at
    FROM bronze_orders GROUP BY 1"""


def compact_bronze_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write spreadsheet rows as daily files, compact them and compare file counts per month."""
    schema = columns(schemas.SHEET_ORDERS, load_month=STRING)
    table = open_batched_table(
        PlainLake.scratch(spark), Table("bronze", "sheets", schema, "load_month")
    )
    load_date = utc_date("ingested_at")
    df = read_input(spark, input_dir, "sheet_orders").withColumn(
        "load_month", format_month(load_date)
    )
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(spark), load_date, "_metadata.row_index"
    )
    table.add("daily-loads", repartitioned_df, split_by=load_date)

    def count_files_by_month(alias: str) -> DataFrame:
        file_stats_df = get_data_file_stats(table.rows(), by="load_month")
        return file_stats_df.groupBy("load_month").agg(F.count("*").alias(alias))

    files_before_df = count_files_by_month("files_before")
    compact_files(table)
    monthly_df = (
        table.rows()
        .groupBy("load_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(load_date).alias("load_days"),
            money_sum("amount").alias("total_amount"),
        )
    )
    return monthly_df.join(files_before_df, "load_month").join(
        count_files_by_month("files_after"), "load_month"
    )


COMPACT_BRONZE_FILES_SQL = f"""
    SELECT {sql.utc_month("ingested_at")} AS load_month, count(*) AS row_count,
        count(DISTINCT {sql.utc_date("ingested_at")}) AS load_days,
        {sql.money_sum("amount")} AS total_amount
    FROM sheet_orders GROUP BY 1"""


def stored_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write raw users to a bronze table and read it by its qualified name."""
    lake = PlainLake.scratch(spark)
    lake.append(LOADED_USERS, read_input(spark, input_dir, "raw_users"))
    return spark.table(lake.qualified_name(LOADED_USERS))


STORED_USERS_SQL = "FROM raw_users"


def tables_after_setup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load users, create the missing bronze tables and count rows. Existing data is preserved."""
    lake = PlainLake.scratch(spark)
    lake.append(LOADED_USERS, read_input(spark, input_dir, "raw_users"))
    lake.ensure(BRONZE_ORDERS, BRONZE_SHEETS, LOADED_USERS)
    return count_table_rows(lake)


TABLES_AFTER_SETUP_SQL = _build_row_counts_sql(
    {
        "bronze.orders": "range(0)",
        "bronze.excel_orders": "range(0)",
        "bronze.raw_users": "raw_users",
    }
)


def appended_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append ingested orders and then pending batches to one table, and read it back."""
    lake = PlainLake.scratch(spark)
    table = Table("bronze", "orders", schemas.BRONZE_ORDERS)
    lake.append(table, read_input(spark, input_dir, "bronze_orders"))
    lake.append(
        table, cast_order_batches(read_input(spark, input_dir, "order_batches"))
    )
    return lake.read(table)


APPENDED_ORDERS_SQL = f"FROM {sql.ALL_ORDER_ROWS}"


def refreshed_sheet_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load spreadsheet rows, then run a full refresh with the same rows, adding no duplicates."""
    lake = PlainLake.scratch(spark)
    df = read_sheet_history(spark, input_dir)
    lake.append(BRONZE_SHEETS, df)
    return lake.refresh(BRONZE_SHEETS, df).select(*schemas.SHEET_ORDERS.names)


REFRESHED_SHEET_ROWS_SQL = "FROM sheet_orders"


def replaced_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the detailed user model, then overwrite its data and schema with the latest records."""
    lake = PlainLake.scratch(spark)
    raw_users_df = read_input(spark, input_dir, "raw_users")
    lake.replace(SILVER_USERS, users.silver_users_detailed(raw_users_df))
    return lake.replace(
        SILVER_USERS, users.silver_users(raw_users_df).drop("transformed_at")
    )


REPLACED_USERS_SQL = f"SELECT {sql.CLEAN_USER_COLUMNS} FROM {sql.LATEST_USERS}"


def orders_by_payment_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write web orders partitioned by payment method and read back all partitions."""
    schema = columns(schemas.BRONZE_ORDERS, payment_key=STRING)
    table = Table("bronze", "orders", schema, partition_by="payment_key")
    df = read_input(spark, input_dir, "bronze_orders")
    df = df.withColumn("payment_key", folder_key("payment_method"))
    stored_df = PlainLake.scratch(spark).refresh(
        table, df.hint("rebalance", "payment_key")
    )
    return stored_df.drop("payment_key")


ORDERS_BY_PAYMENT_PARTITION_SQL = "FROM bronze_orders"
