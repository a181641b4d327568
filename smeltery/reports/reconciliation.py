"""Reconciliation reports that explain sales discrepancies between channels and between layers."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import difference, exact_total, round_total
from smeltery.functions.text import trim_text
from smeltery.models.orders import ARRIVAL_ORDER
from smeltery.models.sheets import ENTRY_ORDER, is_valid_order, get_latest_entries
from smeltery.operators.dedup import hash_prefixed_keys

AMOUNT_TOLERANCE = 0.005


def channel_reconciliation(web_rows: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Compare the latest web and spreadsheet amounts for each order id.

    One aggregation over the union of both tables deduplicates and matches them in a single shuffle.
    """

    def prepare_channel(
        df: DataFrame, channel: str, order_by: Sequence[str]
    ) -> DataFrame:
        sortable_amount = F.struct(*order_by, "amount").alias(channel)
        return df.select(trim_text("order_id").alias("order_id"), sortable_amount)

    web = prepare_channel(web_rows, "web", ARRIVAL_ORDER)
    sheet = prepare_channel(sheet_rows, "sheet", ENTRY_ORDER)
    latest = (
        web.unionByName(sheet, allowMissingColumns=True)
        .where(F.col("order_id") != "")
        .groupBy(hash_prefixed_keys("order_id"))
        .agg(F.max("web").alias("web"), F.max("sheet").alias("sheet"))
    )
    web_amount = F.col("web.amount")
    sheet_amount = F.col("sheet.amount")
    outcome = (
        F.when(F.isnull("sheet"), "web_only")
        .when(F.isnull("web"), "sheet_only")
        .when(
            web_amount.eqNullSafe(sheet_amount)
            | (F.abs(web_amount - sheet_amount) < AMOUNT_TOLERANCE),
            "agree",
        )
        .otherwise("differ")
        .alias("outcome")
    )
    return latest.select(
        "order_id",
        web_amount.alias("web_amount"),
        sheet_amount.alias("sheet_amount"),
        outcome,
    )


def sheet_layer_reconciliation(sheet_rows: DataFrame) -> DataFrame:
    """Break down bronze row counts and amounts per category into superseded, dropped and kept.

    Superseded is derived as bronze minus dropped and kept, which avoids ranking every order's rows.
    """
    outcome = F.when(is_valid_order(), "kept").otherwise("dropped")
    tagged = sheet_rows.withColumn("fate", F.lit("bronze")).unionByName(
        get_latest_entries(sheet_rows).withColumn("fate", outcome)
    )

    def build_breakdown(
        agg_fn: Callable[[Column], Column], subtract_fn: Callable
    ) -> dict[str, Column]:
        bronze, dropped, kept = (
            agg_fn(F.col("fate") == name) for name in ("bronze", "dropped", "kept")
        )
        superseded = subtract_fn(subtract_fn(bronze, dropped), kept)
        return {
            "bronze": bronze,
            "superseded": superseded,
            "dropped": dropped,
            "kept": kept,
        }

    amounts = build_breakdown(
        lambda condition: exact_total(F.when(condition, F.col("amount"))), difference
    )
    return tagged.groupBy(trim_text("category").alias("category")).agg(
        *(
            count.alias(f"{name}_rows")
            for name, count in build_breakdown(F.count_if, operator.sub).items()
        ),
        *(
            round_total(amount).alias(f"{name}_amount")
            for name, amount in amounts.items()
        ),
    )
