"""Spreadsheet jobs: reload bronze and publish sales KPIs, with or without a quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import folder_key, trim_text
from smeltery.models import sheets
from smeltery.operators.combine import AffectedKeyFilter, null_safe_join, union_all
from smeltery.operators.dedup import dedup_latest
from smeltery.operators.quality import enforce_quality_gate
from smeltery.plans.runs import Run
from smeltery.session import run_in_parallel, materialize
from smeltery.sources.workbooks import decode_workbooks, read_workbooks
from smeltery.tables.declared import (
    BRONZE_SHEETS,
    GOLD_SHEET_KPIS,
    REJECTED_WORKBOOKS,
    SILVER_SHEETS,
    UNREADABLE_SHEET_DATES,
    WITHDRAWN_SHEET_ENTRIES,
)
from smeltery.tables.lake import Lake


def run_gated_job(
    lake: Lake, input_dir: str, run: Run | None = None, folder: str | None = None
) -> DataFrame:
    """Reload the workbooks, rebuild silver, run the quality gate and return the new KPIs.

    A failed quality gate raises ``QualityGateError``, leaving silver updated and gold unchanged.
    """
    run = run or Run()
    uploads = read_workbooks(lake.spark, input_dir, folder)
    lake.ensure(BRONZE_SHEETS, SILVER_SHEETS, GOLD_SHEET_KPIS)
    run.execute(
        lake,
        "workbooks",
        {
            "bronze": lambda: load_workbooks(lake, uploads, run.id),
            "silver": lambda: build_silver(lake, lake.read(BRONZE_SHEETS)),
            "gate": lambda: check_silver(lake),
            "gold": lambda: publish_gold(lake, lake.read(SILVER_SHEETS)),
        },
    )
    return lake.read(GOLD_SHEET_KPIS)


def run_direct_job(
    lake: Lake, input_dir: str, run: Run | None = None, folder: str | None = None
) -> DataFrame:
    """Reload workbooks and publish KPIs from bronze, including duplicates and invalid amounts."""
    run = run or Run()
    uploads = read_workbooks(lake.spark, input_dir, folder)
    lake.ensure(BRONZE_SHEETS, GOLD_SHEET_KPIS)
    run.execute(
        lake,
        "workbooks-direct",
        {
            "bronze": lambda: load_workbooks(lake, uploads, run.id),
            "gold": lambda: publish_gold(lake, lake.read(BRONZE_SHEETS)),
        },
    )
    return lake.read(GOLD_SHEET_KPIS)


def run_models(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Rebuild silver and gold from existing bronze rows, without a quality gate."""
    silver = build_silver(lake, bronze)
    gold, _ = run_in_parallel(
        lake.spark,
        lambda: publish_gold(lake, silver),
        lambda: report_unreadable_dates(lake, silver),
    )
    return gold


def load_workbooks(lake: Lake, uploads: DataFrame, load_id: str) -> DataFrame:
    """Overwrite bronze with the uploaded rows and record the files that cannot be loaded."""
    decoded = decode_workbooks(uploads)
    run_in_parallel(
        lake.spark,
        lambda: lake.refresh(BRONZE_SHEETS, decoded.sheet_rows()),
        lambda: lake.put_partition(
            REJECTED_WORKBOOKS, load_id, decoded.rejected_files()
        ),
    )
    return lake.read(BRONZE_SHEETS)


def build_silver(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Rebuild silver, partitioned by city, and the withdrawn entries used by ``reload_cities``."""
    silver, _ = run_in_parallel(
        lake.spark,
        lambda: lake.refresh(SILVER_SHEETS, sheets.silver_sheet_orders(bronze)),
        lambda: lake.refresh(
            WITHDRAWN_SHEET_ENTRIES, sheets.get_withdrawn_entries(bronze)
        ),
    )
    return silver


def report_unreadable_dates(lake: Lake, silver: DataFrame) -> DataFrame:
    return lake.refresh(
        UNREADABLE_SHEET_DATES, silver.where(F.isnotnull("unreadable_date"))
    )


def read_city(lake: Lake, city: str | None) -> DataFrame:
    """Return a city's silver orders, scanning only its partition."""
    partition_key = folder_key(F.lit(city).cast("string"))
    return lake.read(SILVER_SHEETS).where(F.col("city_key") == partition_key)


def reload_cities(lake: Lake, new_rows: DataFrame) -> DataFrame:
    """Merge new bronze rows into silver and return the ``city_key`` of each changed partition.

    The rest of bronze is not read. Affected orders are looked up in silver and in the withdrawn
    entries, and only city partitions with inserted or deleted rows are rewritten.
    """
    table = SILVER_SHEETS
    merge_key = "source_order_id"
    silver = lake.read(table)
    key_filter = AffectedKeyFilter(new_rows, ["order_id"])
    existing = materialize(key_filter.look_up(silver, [merge_key]), "touched-orders")
    withdrawn = key_filter.look_up(lake.read(WITHDRAWN_SHEET_ENTRIES), [merge_key])
    incoming = sheets.to_silver(sheets.get_latest_entries(new_rows)).select(
        *table.schema.names
    )
    # Break ties in favour of the stored entry to keep the merge idempotent.
    candidates = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        existing.unionByName(withdrawn, allowMissingColumns=True).withColumn(
            "is_stored", F.lit(True)
        )
    )
    updates = dedup_latest(candidates, [merge_key], [*sheets.ENTRY_ORDER, "is_stored"])
    updates = materialize(
        updates.where(~F.col("is_stored")).drop("is_stored"), "new-entries"
    )

    inserts = updates.where(sheets.is_valid_order())
    deletes = null_safe_join(
        existing, updates.select(merge_key), [merge_key], "left_semi"
    )
    changed_cities = materialize(
        union_all([inserts, deletes]).select("city_key").distinct(), "changed-cities"
    )
    # The filter matches every key, but lets Spark prune the other cities' partitions.
    partition_rows = silver.join(
        changed_cities.where(F.col("city_key") > ""), "city_key", "left_semi"
    )
    unchanged = null_safe_join(
        partition_rows, updates.select(merge_key), [merge_key], "left_anti"
    )
    lake.replace_partitions(table, changed_cities, union_all([unchanged, inserts]))
    lake.append(WITHDRAWN_SHEET_ENTRIES, updates.where(sheets.is_withdrawn()))
    return changed_cities


def check_silver(lake: Lake) -> dict[str, int]:
    table = SILVER_SHEETS
    return enforce_quality_gate(lake.read(table), sheets.silver_checks(), str(table))


def publish_gold(lake: Lake, orders: DataFrame) -> DataFrame:
    return lake.refresh(GOLD_SHEET_KPIS, sheets.gold_sales_kpis(orders))


def compare_layers_by_category(lake: Lake) -> DataFrame:
    """Return bronze and silver row counts alongside the gold metrics for each category."""
    bronze = lake.read(BRONZE_SHEETS).select(trim_text("category"), F.lit(True))
    tagged_df = bronze.union(lake.read(SILVER_SHEETS).select("category", F.lit(False)))
    gold = lake.read(GOLD_SHEET_KPIS)
    combined_df = tagged_df.toDF("category", "is_raw").unionByName(
        gold, allowMissingColumns=True
    )
    return combined_df.groupBy("category").agg(
        F.count_if("is_raw").alias("bronze_rows"),
        F.count_if(~F.col("is_raw")).alias("silver_rows"),
        F.zeroifnull(F.max("total_orders")).alias("gold_orders"),
        F.zeroifnull(F.max("total_sales")).alias("gold_sales"),
    )
