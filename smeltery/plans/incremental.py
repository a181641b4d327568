"""Incremental updates to silver and gold tables, as an alternative to full rebuilds.

Each class exposes ``apply(increment, df)`` for batch or streaming jobs. The results match a full
rebuild regardless of row arrival order. A partially applied increment must be retried, and
reapplying a completed one is safe. No quality gate is enforced.

Each job with a gold table maintains its own silver table because it must see every change to it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.functions.money import TOTAL_SCHEMA
from smeltery.models import orders, sheets, users
from smeltery.operators.combine import null_safe_join
from smeltery.schemas import BIGINT, INT, STRING, TIMESTAMP, columns
from smeltery.session import run_in_parallel
from smeltery.sources.order_batches import cast_order_batches, unreadable_order_times
from smeltery.sources.payloads import parse_pages
from smeltery.sources.workbooks import decode_workbooks
from smeltery.tables import declared
from smeltery.tables.incremental import (
    UpsertTable,
    DeduplicatedTable,
    TotalsTable,
    append_increment,
    open_batched_table,
)
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table


class IncrementalBronzeOrders:
    """Maintains deduplicated bronze orders and an audit table of unparseable order timestamps."""

    def __init__(self, lake: Lake):
        bronze = Table("bronze", "live_orders", schemas.BRONZE_ORDERS)
        audit_table = Table(
            "audit", "live_unreadable_order_times", declared.UNREADABLE_ORDER_TIME
        )
        self.bronze = DeduplicatedTable(lake, bronze, "record_id")
        self.unreadable = DeduplicatedTable(lake, audit_table, "record_id")

    def apply(self, increment: str, batches: DataFrame) -> None:
        run_in_parallel(
            batches.sparkSession,
            lambda: self.bronze.add(increment, cast_order_batches(batches)),
            lambda: self.unreadable.add(increment, unreadable_order_times(batches)),
        )


class IncrementalSilverOrders:
    """Maintains the latest cleaned record for each web order."""

    NAME = "live_orders"

    def __init__(self, lake: Lake):
        schema = columns(declared.CLEAN_ORDER, ingested_at=TIMESTAMP, record_id=BIGINT)
        table = Table("silver", self.NAME, schema)
        self.silver = UpsertTable(lake, table, ["order_id"], orders.ARRIVAL_ORDER)

    def apply(self, increment: str, bronze: DataFrame) -> None:
        self.silver.merge(increment, orders.clean_orders(bronze))

    def merge_actions(self, increment: str) -> DataFrame:
        """Return silver orders with the ``merge_action`` applied by the latest increment."""
        action = (
            F.when(F.col("merged_in") != increment, "kept")
            .when(F.isnull("replaced.record_id"), "inserted")
            .otherwise("updated")
        )
        return self.silver.read_with_origin().select(
            *declared.CLEAN_ORDER.names, "ingested_at", action.alias("merge_action")
        )


class IncrementalOrderKpis(IncrementalSilverOrders):
    """Maintains silver orders and updates revenue KPIs using only the changed orders."""

    NAME = "live_kpi_orders"
    GOLD = Table("gold", "live_financial_kpis", declared.ORDER_KPIS)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = columns(
            category=STRING,
            total_orders=BIGINT,
            successful_orders=BIGINT,
            priced_orders=BIGINT,
            revenue=TOTAL_SCHEMA,
        )
        self.lake = lake
        self.sums = TotalsTable(
            lake,
            Table("gold", "live_revenue_sums", schema),
            ["category"],
            "total_orders",
        )

    def apply(self, increment: str, bronze: DataFrame) -> None:
        super().apply(increment, bronze)
        changes = self.silver.changes(increment).groupBy("category")
        self.sums.adjust(increment, changes.agg(*orders.revenue_sums(F.col("weight"))))
        self.lake.refresh(self.GOLD, orders.kpis_from_sums(self.sums.read()))


class IncrementalSheetKpis:
    """Updates spreadsheet rows, the latest entry per order and sales KPIs with each upload."""

    GOLD = Table("gold", "live_excel_sales_kpis", declared.SHEET_KPIS)

    def __init__(self, lake: Lake):
        bronze_schema = declared.BRONZE_SHEETS.schema
        sums_schema = columns(
            category=STRING,
            city=STRING,
            orders=BIGINT,
            priced_orders=BIGINT,
            sales=TOTAL_SCHEMA,
        )
        self.lake = lake
        self.bronze = open_batched_table(
            lake, Table("bronze", "live_excel_orders", bronze_schema)
        )
        self.rejected = open_batched_table(
            lake, Table("audit", "live_rejected_workbooks", declared.REJECTED_WORKBOOK)
        )
        # Retain invalid orders too, so a late-arriving older entry is not treated as the latest.
        silver_schema = columns(
            schemas.SHEET_COLUMNS, declared.SHEET_ORIGIN, order_date=schemas.DATE
        )
        self.silver = UpsertTable(
            lake,
            Table("silver", "live_excel_orders", silver_schema),
            ["source_order_id"],
            sheets.ENTRY_ORDER,
        )
        self.sums = TotalsTable(
            lake,
            Table("gold", "live_excel_sales_sums", sums_schema),
            ["category", "city"],
            "orders",
        )

    def apply(self, increment: str, uploads: DataFrame) -> None:
        if not (self.bronze.has(increment) and self.rejected.has(increment)):
            decoded = decode_workbooks(uploads)
            run_in_parallel(
                uploads.sparkSession,
                lambda: append_increment(self.bronze, increment, decoded.sheet_rows()),
                lambda: append_increment(
                    self.rejected, increment, decoded.rejected_files()
                ),
            )
        self.silver.merge(
            increment, sheets.clean_entries(self.bronze.batch_rows(increment))
        )
        changes = self.silver.changes(increment).where(sheets.is_valid_order())
        self.sums.adjust(increment, sheets.sales_sums(changes, F.col("weight")))
        self.lake.refresh(self.GOLD, sheets.kpis_from_sums(self.sums.read()))


class IncrementalSilverUsers:
    """Maintains the latest cleaned record for each user and an audit table of rejected pages."""

    NAME = "live_users"

    def __init__(self, lake: Lake):
        schema = columns(
            user_id=BIGINT,
            **dict.fromkeys(users.ATTRIBUTES, STRING),
            ingested_at=STRING,
            payload_id=BIGINT,
            element_index=INT,
            record_id=BIGINT,
        )
        self.bronze = open_batched_table(
            lake, Table("bronze", self.NAME, declared.PAGE_USER)
        )
        self.rejected = open_batched_table(
            lake, Table("audit", f"{self.NAME}_rejected_pages", declared.REJECTED_PAGE)
        )
        order_by = (*users.PAGE_ORDER, "record_id")
        self.silver = UpsertTable(
            lake, Table("silver", self.NAME, schema), ["user_id"], order_by
        )

    def apply_history(self, increment: str, raw_users: DataFrame) -> None:
        """Upsert historical users. They have no page metadata, so fetched records win ties."""
        null_page_columns = dict.fromkeys(("payload_id", "element_index"), F.lit(None))
        self._merge(increment, raw_users.withColumns(null_page_columns))

    def apply(self, increment: str, pages: DataFrame) -> None:
        if not (self.bronze.has(increment) and self.rejected.has(increment)):
            parsed = parse_pages(pages)
            run_in_parallel(
                pages.sparkSession,
                lambda: append_increment(self.bronze, increment, parsed.users()),
                lambda: append_increment(
                    self.rejected, increment, parsed.rejected_pages()
                ),
            )
        fetched_users = self.bronze.batch_rows(increment)
        self._merge(increment, fetched_users.withColumn("record_id", F.lit(None)))

    def merge_actions(self, increment: str) -> DataFrame:
        """Return silver users with the ``merge_action`` applied by the latest increment."""
        old_values = F.struct(
            *(F.col("replaced")[name].alias(name) for name in users.ATTRIBUTES)
        )
        action = (
            F.when(F.col("merged_in") != increment, "unchanged")
            .when(F.isnull("replaced.user_id"), "inserted")
            .when(F.struct(*users.ATTRIBUTES) == old_values, "unchanged")
            .otherwise("changed")
        )
        return self.silver.read_with_origin().select(
            "user_id", *users.ATTRIBUTES, action.alias("merge_action")
        )

    def _merge(self, increment: str, bronze: DataFrame) -> None:
        self.silver.merge(increment, users.clean_users(bronze))


class IncrementalUsersSummary(IncrementalSilverUsers):
    """Maintains silver users and the per-city summary as users change city or company."""

    NAME = "live_city_users"
    _FIRM = ("company_name", "city")
    GOLD = Table(
        "gold",
        "live_users_summary",
        columns(declared.CITY_USERS, last_fetched_at=TIMESTAMP),
    )

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.lake = lake
        # Distinct counts and maximums do not support retraction, so track user counts per value.
        staff_schema = columns(company_name=STRING, city=STRING, users=BIGINT)
        self.staff = TotalsTable(
            lake, Table("gold", "live_staff", staff_schema), self._FIRM, "users"
        )
        # `members` counts a city's users per `ingested_at`, or its companies where that is null.
        sums_schema = columns(city=STRING, ingested_at=STRING, members=BIGINT)
        self.sums = TotalsTable(
            lake,
            Table("gold", "live_user_sums", sums_schema),
            ["city", "ingested_at"],
            "members",
        )

    def _summary(self) -> DataFrame:
        fetched_at = F.concat("ingested_at", F.lit("Z")).cast("timestamp")
        is_user_count = F.isnotnull("ingested_at")
        members = F.col("members")
        return (
            self.sums.read()
            .groupBy("city")
            .agg(
                F.sum(F.when(is_user_count, members)).alias("total_users"),
                F.sum(F.when(is_user_count, 0).otherwise(members)).alias(
                    "unique_companies"
                ),
                F.max(fetched_at).alias("last_fetched_at"),
            )
        )

    def _company_changes(self, increment: str) -> DataFrame:
        """Return a ``weight`` per affected company and city: 1 if added, -1 if removed, else 0."""
        deltas = self.staff.batches.batch_rows(increment).withColumnRenamed(
            "users", "change"
        )
        joined = null_safe_join(
            deltas, self.staff.read_touched_by(increment), self._FIRM, "left"
        )
        current_count = F.zeroifnull("users")
        weight = F.sign(current_count) - F.sign(current_count - F.col("change"))
        return joined.select("city", weight.cast("int").alias("weight"))

    def _merge(self, increment: str, bronze: DataFrame) -> None:
        super()._merge(increment, bronze)
        changes = self.silver.changes(increment)
        by_company = changes.where(F.isnotnull("company_name")).groupBy(*self._FIRM)
        self.staff.adjust(increment, by_company.agg(F.sum("weight").alias("users")))
        deltas = changes.unionByName(
            self._company_changes(increment), allowMissingColumns=True
        )
        city_deltas = deltas.groupBy("city", "ingested_at").agg(
            F.sum("weight").alias("members")
        )
        self.sums.adjust(increment, city_deltas)
        self.lake.refresh(self.GOLD, self._summary())
