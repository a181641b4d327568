import pytest

from smeltery.operators import combine
from smeltery.operators.quality import QualityGateError
from smeltery.plans import orders, refresh, sheets, users
from smeltery.plans.model_tests import check_stored_models
from smeltery.plans.runs import Run
from smeltery.tables import declared
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    DAY_1,
    DAY_2,
    DAY_3,
    SAMPLE_SHEET_ROWS,
    make_api_user,
    batch_record,
    order,
    make_page,
    sheet_entry,
    table,
    make_sample_orders,
    make_upload,
    write_inputs,
)
from tests.support.workbooks import workbook

SAMPLE_ORDER_KPIS = [
    ("ELECTRONICS", 4, 4, 4580.0, 1145.0),
    ("HOME & KITCHEN", 2, 1, 320.0, 320.0),
    ("BOOKS", 2, 2, 110.0, 55.0),
    ("APPAREL", 2, 1, 85.5, 85.5),
]

SAMPLE_SHEET_KPIS = [
    ("Apparel", 2, 330.0, 165.0, "Bursa"),
    ("Books", 2, 170.0, 85.0, "Istanbul"),
    ("Electronics", 4, 8950.0, 2237.5, "Izmir"),
    ("Home", 2, 800.5, 400.25, "Izmir"),
]


class TestOrdersJob:
    @pytest.fixture
    def clean_input(self, tmp_path):
        return write_inputs(
            tmp_path / "clean", order_batches=make_sample_orders(batch_record)
        )

    def test_rerun_appends_to_bronze_without_changing_kpis(self, lake, clean_input):
        for load_count in (1, 2):
            kpis_df = orders.run_orders_job(lake, clean_input)
            assert kpis_df.drop("last_calculated_at").collect() == SAMPLE_ORDER_KPIS
            assert lake.read(declared.BRONZE_ORDERS).count() == 10 * load_count
        names_df = lake.read(declared.SILVER_ORDERS).select("customer_name")
        assert collect_sorted_rows(names_df) == [("ODO D'ARC",)] * 10

    def test_quality_gate_failure_updates_silver_but_not_gold(
        self, lake, clean_input, tmp_path
    ):
        published_rows = collect_sorted_rows(orders.run_orders_job(lake, clean_input))
        invalid_record = batch_record(
            99, "W-0", -1.0, received_at=DAY_3, order_timestamp="soon"
        )
        with pytest.raises(
            QualityGateError, match="nonpositive_amounts=1, repeated_ids=0"
        ):
            orders.run_orders_job(
                lake, write_inputs(tmp_path / "bad", order_batches=[invalid_record])
            )
        assert (
            collect_sorted_rows(lake.read(declared.GOLD_ORDER_KPIS)) == published_rows
        )
        assert lake.read(declared.SILVER_ORDERS).where("amount = -1").count() == 1
        assert (
            lake.read(declared.UNREADABLE_ORDER_TIMES).first().timestamp_text == "soon"
        )

    def test_retry_after_post_write_failure_is_idempotent(
        self, lake, clean_input, monkeypatch
    ):
        load_batches = orders.load_batches
        failures = [ConnectionError("lost for the test")]

        def load_and_fail_once(*args):
            load_batches(*args)
            if failures:
                raise failures.pop()

        monkeypatch.setattr(orders, "load_batches", load_and_fail_once)
        orders.run_orders_job(lake, clean_input, Run(stop_after="bronze"))
        assert not failures and lake.read(declared.BRONZE_ORDERS).count() == 10

    def test_extreme_amount_reaches_gold_without_affecting_other_categories(
        self, lake, tmp_path
    ):
        records = [
            *make_sample_orders(batch_record),
            batch_record(99, "big", 1e30, category="Books"),
        ]
        kpis_df = orders.run_orders_job(
            lake, write_inputs(tmp_path / "in", order_batches=records)
        )
        other_kpis = [row for row in SAMPLE_ORDER_KPIS if row[0] != "BOOKS"]
        books_kpis = ("BOOKS", 3, 3, 1e30, 1e30 / 3)
        assert kpis_df.drop("last_calculated_at").collect() == [books_kpis, *other_kpis]

    def test_quarantine_preserves_raw_values_without_falling_back_to_older_rows(
        self, lake
    ):
        rows = [
            order(1, "a"),
            order(2, "a", 0.0, category=" toys"),
            order(3, "b", None),
        ]
        kpis_df = orders.publish_with_quarantine(
            lake, table(lake.spark, "bronze_orders", rows)
        )
        assert collect_sorted_rows(kpis_df) == [
            ("BOOKS", 1, 1, None, None, 0),
            ("TOYS", 0, 0, None, None, 1),
        ]
        quarantined_df = lake.read(declared.QUARANTINED_ORDERS).select(
            "record_id", "category", "reason"
        )
        assert collect_sorted_rows(quarantined_df) == [(2, " toys", "amount <= 0")]


class TestRun:
    def test_resumes_from_first_incomplete_step(self, lake):
        calls = []
        failures = [OSError("second"), OSError("first")]

        def run_flaky_step():
            calls.append("flaky")
            if failures:
                raise failures.pop()

        steps = {
            "a": lambda: calls.append("a"),
            "flaky": run_flaky_step,
            "z": lambda: calls.append("z"),
        }
        with pytest.raises(OSError, match="second"):
            Run("night").execute(lake, "job", steps)
        Run("night").execute(lake, "job", steps)
        Run("night").execute(lake, "job", steps)
        assert calls == ["a", "flaky", "flaky", "flaky", "z"]

    def test_rejects_invalid_run_id_and_unknown_step(self, lake):
        with pytest.raises(ValueError, match="run id"):
            Run("../night")
        with pytest.raises(ValueError, match="no step b"):
            Run(stop_after="b").execute(lake, "job", {"a": print})


class TestSpreadsheetJobs:
    def test_quality_gate_detects_padded_duplicate_ids_and_invalid_dates(
        self, lake, tmp_path
    ):
        uploads = [
            make_upload("a.xlsx", workbook(SAMPLE_SHEET_ROWS)),
            make_upload("broken.xlsx", b"PK"),
        ]
        kpis_df = sheets.run_gated_job(
            lake, write_inputs(tmp_path / "clean", workbook_files=uploads)
        )
        assert collect_sorted_rows(kpis_df.drop("calculated_at")) == SAMPLE_SHEET_KPIS
        assert lake.read(declared.REJECTED_WORKBOOKS).first().file_path == "broken.xlsx"

        published_rows = collect_sorted_rows(kpis_df)
        invalid_workbook = workbook([[" D-1", "Odo", "Home", 5, "2026-02-30", "Alder"]])
        uploads.append(make_upload("b.xlsx", invalid_workbook, DAY_2))
        with pytest.raises(
            QualityGateError, match="repeated_ids=1, bad_amounts=0, bad_dates=1"
        ):
            sheets.run_gated_job(
                lake, write_inputs(tmp_path / "bad", workbook_files=uploads)
            )
        assert (
            collect_sorted_rows(lake.read(declared.GOLD_SHEET_KPIS)) == published_rows
        )
        assert lake.read(declared.BRONZE_SHEETS).count() == 11

    def test_direct_job_is_idempotent_on_folder_input(self, lake, tmp_path):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "a.xlsx").write_bytes(workbook(SAMPLE_SHEET_ROWS))
        for _ in range(2):
            kpis_df = sheets.run_direct_job(lake, "unused", folder=str(tmp_path / "in"))
            assert (
                collect_sorted_rows(kpis_df.drop("calculated_at")) == SAMPLE_SHEET_KPIS
            )

    @staticmethod
    def bronze(lake, records):
        df = table(lake.spark, "sheet_orders", records)
        return df.withColumn("uploaded_at", df.ingested_at)

    def test_uses_latest_record_and_reports_its_unparseable_date(self, lake):
        records = [
            sheet_entry(1, "withdrawn", order_date="n/a"),
            sheet_entry(2, "withdrawn", -1.0),
            sheet_entry(3, "undated"),
            sheet_entry(4, "undated", 7.0, order_date="soon"),
        ]
        sheets.run_models(lake, self.bronze(lake, records))
        silver_df = lake.read(declared.SILVER_SHEETS).select(
            "order_id", "amount", "order_date"
        )
        assert collect_sorted_rows(silver_df) == [("undated", 7.0, None)]
        report_df = lake.read(declared.UNREADABLE_SHEET_DATES)
        assert collect_sorted_rows(report_df) == [
            ("undated", "soon", DAY_1, "a.xlsx", 4)
        ]

    @pytest.mark.parametrize("filter_words", [1, 1000])
    def test_reload_rewrites_only_changed_city_partitions(
        self, lake, monkeypatch, filter_words
    ):
        monkeypatch.setattr(combine, "BROADCAST_ROWS", filter_words)
        city_by_order_id = {
            "moves": "Left",
            "vanishes": None,
            "stays": "",
            "also stays": "Gains",
        }
        initial_records = [
            sheet_entry(row_num, order_id, city=city, ingested_at=DAY_2)
            for row_num, (order_id, city) in enumerate(city_by_order_id.items())
        ]
        initial_records.append(sheet_entry(9, "withdrawn", None, ingested_at=DAY_2))
        updates = [
            sheet_entry(4, "withdrawn", city="Too late", ingested_at=DAY_1),
            sheet_entry(1, "moves", city="Gains", ingested_at=DAY_3),
            sheet_entry(2, "vanishes", 0.0, ingested_at=DAY_3),
            sheet_entry(3, "stays", city="Too late", ingested_at=DAY_1),
        ]
        sheets.build_silver(lake, self.bronze(lake, initial_records))

        def get_partition_files(city):
            return collect_sorted_rows(
                sheets.read_city(lake, city).select("_metadata.file_path")
            )

        files_before = get_partition_files("")
        assert sheets.reload_cities(lake, self.bronze(lake, updates)).count() == 3
        for replayed_batch in (updates, initial_records):
            assert sheets.reload_cities(
                lake, self.bronze(lake, replayed_batch)
            ).isEmpty()
        silver_df = lake.read(declared.SILVER_SHEETS).select("order_id", "city")
        assert collect_sorted_rows(silver_df) == [
            ("also stays", "Gains"),
            ("moves", "Gains"),
            ("stays", ""),
        ]
        assert get_partition_files("") == files_before != []


class TestUsersJobs:
    @pytest.fixture
    def pages(self, tmp_path):
        api_users = [
            make_api_user(1),
            make_api_user(2, " Alder", "Bolt"),
            make_api_user(3, "Birch"),
        ]
        return write_inputs(
            tmp_path / "in", user_payloads=[make_page(1, api_users), make_page(2, "[")]
        )

    def test_second_load_fails_quality_gate_without_deduplication(self, lake, pages):
        summary_df = users.run_users_job(lake, pages, deduplicate=False)
        assert collect_sorted_rows(summary_df.drop("calculated_at")) == [
            ("Alder", 2, 2),
            ("Birch", 1, 1),
        ]
        published_rows = collect_sorted_rows(summary_df)
        with pytest.raises(QualityGateError, match="surplus_rows=3, null_emails=0"):
            users.run_users_job(lake, pages, deduplicate=False)
        assert collect_sorted_rows(lake.read(declared.GOLD_USERS)) == published_rows
        assert lake.read(declared.SILVER_USERS).count() == 6
        assert lake.read(declared.REJECTED_PAGES).count() == 2

        deduped_summary_df = users.run_users_job(lake, pages)
        assert collect_sorted_rows(deduped_summary_df.drop("calculated_at")) == [
            ("Alder", 2, 2),
            ("Birch", 1, 1),
        ]

    def test_failing_model_tests_do_not_block_gold(self, lake):
        records = [{"id": 1, "ingested_at": "2026-03-01T00:00:00", "record_id": 1}] * 3
        gold_df = users.build_models(lake, table(lake.spark, "raw_users", records))
        assert collect_sorted_rows(users.run_model_tests(lake)) == [
            ("email_address_not_null", 3, False),
            ("user_id_not_null", 0, True),
            ("user_id_unique", 1, False),
        ]
        assert gold_df.first().total_users == 3


def test_quality_gate_failure_does_not_block_other_jobs(lake, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        order_batches=[batch_record(1, "a", -5.0)],
        workbook_files=[make_upload("a.xlsx", workbook(SAMPLE_SHEET_ROWS))],
        user_payloads=[make_page(1, [make_api_user(1)])],
    )
    refresh.refresh_all(lake, input_dir)
    assert collect_sorted_rows(
        lake.read(refresh.JOB_OUTCOMES).select("job", "outcome")
    ) == [
        ("orders", "gate_failed"),
        ("users", "published"),
        ("workbooks", "published"),
    ]
    assert collect_sorted_rows(
        refresh.count_table_rows(lake).where("layer = 'gold'").drop("layer")
    ) == [
        ("dim_users_summary", 1),
        ("excel_sales_kpis", 4),
        ("sales_financial_kpis", 0),
    ]


def test_declared_model_tests_report_failures_without_modifying_tables(lake):
    rows = [order(1, "a", 0.0), order(2, "a", None), order(3, None), order(4, None)]
    silver_df = lake.replace(
        declared.SILVER_ORDERS, table(lake.spark, "bronze_orders", rows)
    )
    models_yaml = """
        models:
          - name: silver.orders_cleaned
            columns:
              - {name: order_id, tests: [unique, not_null, positive, unique]}
              - {name: amount, tests: [positive, accepted_values]}
              - {name: record_id, tests: [unique]}
              - {name: colour, tests: [not_null]}
              - name: status
          - name: gold.nothing
            columns: [{name: city, tests: [unique]}]"""
    assert collect_sorted_rows(check_stored_models(lake, models_yaml)) == [
        ("gold.nothing", "city", "unique", None, None, "error"),
        ("silver.orders_cleaned", "amount", "accepted_values", None, None, "error"),
        ("silver.orders_cleaned", "amount", "positive", 4, 1, "fail"),
        ("silver.orders_cleaned", "colour", "not_null", None, None, "error"),
        ("silver.orders_cleaned", "order_id", "not_null", 4, 2, "fail"),
        ("silver.orders_cleaned", "order_id", "positive", None, None, "error"),
        ("silver.orders_cleaned", "order_id", "unique", 4, 1, "fail"),
        ("silver.orders_cleaned", "record_id", "unique", 4, 0, "pass"),
    ]
    assert lake.read(declared.SILVER_ORDERS).inputFiles() == silver_df.inputFiles()
    with pytest.raises(ValueError, match="must list models"):
        check_stored_models(lake, "tests: [unique]")
