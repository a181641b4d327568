"""Test reports against hand-computed results for small inputs with nulls, ties and edge cases."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.queries import all_queries
from smeltery.reports.customers import customer_order_summary
from smeltery.reports.monitoring import order_status_transitions
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    DAY_1,
    DAY_2,
    DAY_3,
    utc_timestamp,
    batch_record,
    order,
    make_page,
    rule,
    sheet_entry,
    table,
    write_inputs,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            all_queries()[name](spark, write_inputs(tmp_path / "in", **tables))
        )

    return run_report


def later(seconds: float):
    return DAY_1 + timedelta(seconds=seconds)


def user(
    record_id: int, user_id: int | None, email: str | None, day: int = 1, **overrides
) -> dict:
    ingestion_metadata = {"record_id": record_id, "ingested_at": f"2026-03-0{day}"}
    return {"id": user_id, "email": email, **ingestion_metadata, **overrides}


def make_commit_rows(
    snapshot_id: int, day: str, inserts: dict | None = None, deletes: dict | None = None
):
    commit_metadata = {
        "snapshot_id": snapshot_id,
        "committed_at": utc_timestamp(day),
        "operation": "overwrite",
    }
    return [
        row | commit_metadata | {"row_id": row_id, "row_op": row_op}
        for row_op, rows in [("insert", inserts), ("delete", deletes)]
        for row_id, row in (rows or {}).items()
    ]


class TestCustomersAndRevenue:
    def test_customer_order_summary(self, report):
        orders = [
            order(1, "a", 99.0, customer_email="ann"),
            order(2, "a", 1.005, customer_email=" ANN\t", category="toys"),
            order(
                3,
                "b",
                5.0,
                customer_email="ann",
                status="RETURNED",
                order_timestamp=later(9.9),
            ),
            order(
                4,
                "c",
                None,
                customer_email="ann",
                category=None,
                order_timestamp=later(12),
            ),
            order(5, "d", customer_email="bo"),
            order(6, "e", customer_email="bo"),
            order(7, "f", customer_email="cy", category=None),
            order(
                8, "g", None, customer_email="cy", category=None, order_timestamp=None
            ),
            order(9, "h", customer_email=" "),
        ]
        assert report("customer_order_summary", bronze_orders=orders) == [
            ("ann", 3, 1.01, DAY_1, later(12), 9, "BOOKS"),
            ("bo", 2, 20.0, DAY_1, DAY_1, 0, "BOOKS"),
            ("cy", 2, 10.0, DAY_1, DAY_1, None, None),
        ]

    def test_longest_gap_is_zero_for_many_orders_with_same_timestamp(self, spark):
        record_ids = F.explode(F.sequence(F.lit(1), F.lit(60_000)))
        orders_df = table(spark, "bronze_orders", [order(1, "a")]).withColumn(
            "record_id", record_ids
        )
        summary = customer_order_summary(
            orders_df.withColumn("order_id", F.hex("record_id"))
        ).first()
        assert (summary.total_orders, summary.longest_gap_seconds) == (60_000, 0)

    def test_customer_revenue_ranking(self, report):
        amounts = [
            ("b", 25.0),
            ("a", 24.995),
            ("c", 30.0),
            (" C", 20.0),
            ("c", -5.0),
            ("d", 0.0),
        ]
        orders = [
            order(n, str(n), x, customer_email=email)
            for n, (email, x) in enumerate(amounts)
        ]
        orders += [order(8, "x", customer_email=None), order(9, "y", status=" shipped")]
        assert report("customer_revenue_ranking", bronze_orders=orders) == [
            ("a", 25.0, 2, 0.75),
            ("b", 25.0, 3, 1.0),
            ("c", 50.0, 1, 0.5),
        ]

    def test_revenue_subtotals(self, report):
        orders = [
            order(1, "a", 1.0),
            order(2, "b", 2.0, payment_method=None, customer_email="ODO@shop.example"),
            order(3, "c", 4.0, category=None, customer_email="", status="PENDING"),
        ]
        assert report("revenue_subtotals", bronze_orders=orders * 2) == [
            ("both", None, "card", 1, 0, 0.0),
            ("both", "BOOKS", None, 1, 1, 2.0),
            ("both", "BOOKS", "card", 1, 1, 1.0),
            ("category", None, None, 1, 0, 0.0),
            ("category", "BOOKS", None, 2, 1, 3.0),
            ("payment", None, None, 1, 1, 2.0),
            ("payment", None, "card", 2, 1, 1.0),
            ("total", None, None, 3, 1, 3.0),
        ]

    def test_revenue_subtotals_count_distinct_customers_per_group(self, report):
        orders = [
            order(1, "a", 1.0, category=None, payment_method=None),
            order(2, "b", 2.0, category=None, payment_method=""),
            order(3, "c", 4.0, category=" ", payment_method=None),
            order(4, "d", None, category="", payment_method=None),
            order(5, None, 8.0, category="moved", customer_email="gone@shop.example"),
            order(6, None, 16.0, category="", payment_method="", customer_email=None),
            order(
                7,
                "",
                32.0,
                category="",
                payment_method=None,
                customer_email="ida@shop.example",
            ),
        ]
        assert report("revenue_subtotals", bronze_orders=orders * 2) == [
            ("both", None, None, 1, 1, 1.0),
            ("both", None, "", 1, 1, 2.0),
            ("both", "", None, 3, 2, 36.0),
            ("both", "", "", 1, 0, 16.0),
            ("category", None, None, 2, 1, 3.0),
            ("category", "", None, 4, 2, 52.0),
            ("payment", None, None, 4, 2, 37.0),
            ("payment", None, "", 2, 1, 18.0),
            ("total", None, None, 6, 2, 55.0),
        ]

    def test_revenue_subtotals_with_empty_input(self, report):
        assert report("revenue_subtotals") == []

    def test_top_cities_by_sales(self, report):
        sales = [
            ("b", 10),
            ("a", 10),
            ("B", 10),
            ("z", 15),
            (" z", 5),
            ("", 20),
            (None, 30),
        ]
        entries = [
            sheet_entry(n, str(n), x, city=city) for n, (city, x) in enumerate(sales)
        ]
        entries += [sheet_entry(8, "x", 99), sheet_entry(9, "x", 0)]
        entries.append(sheet_entry(10, None, category=None))
        assert report("top_cities_by_sales", sheet_orders=entries) == [
            (None, 1, "Alder", 1, 10.0, 1.0),
            ("Books", 1, "z", 2, 20.0, 0.2),
            ("Books", 2, "B", 1, 10.0, 0.1),
            ("Books", 3, "a", 1, 10.0, 0.1),
        ]

    def test_revenue_by_user_city(self, report):
        emails = ["A@x", "a@x", "old@x", "zero@x", "none", "b@x", None]
        orders = [
            order(n, str(n), 2.0**n, customer_email=email)
            for n, email in enumerate(emails)
        ]
        users = [
            user(9, 1, "old@x"),
            user(2, 1, " a@X", day=2, city=" Alder"),
            user(3, 2, "a@x", city="Birch"),
            user(4, 0, "zero@x"),
            user(5, 3, "none"),
            user(6, 4, "b@x"),
        ]
        assert report(
            "revenue_by_user_city", bronze_orders=orders, raw_users=users
        ) == [
            (False, None, 4, 0, 92.0),
            (True, None, 1, 1, 32.0),
            (True, "Alder", 2, 1, 3.0),
        ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(*[st.integers(0, 3)] * 3), min_size=12, max_size=30))
@pytest.mark.parametrize(
    "summarise", [customer_order_summary, order_status_transitions]
)
def test_results_are_independent_of_skew_threshold(spark, summarise, rows):
    orders = [
        order(
            n,
            str(key),
            status=str(status),
            order_timestamp=later(offset),
            ingested_at=later(offset),
        )
        for n, (key, status, offset) in enumerate(rows)
    ]
    bronze_df = table(spark, "bronze_orders", orders * 2)
    assert collect_sorted_rows(
        summarise(bronze_df, large_rows=1)
    ) == collect_sorted_rows(summarise(bronze_df))


class TestMonitoring:
    def test_duplicate_order_keys(self, report):
        orders = [
            *[order(1, None, None)] * 2,
            order(2, "changed"),
            order(3, "changed", 5.0),
            order(4, "changed", ingested_at=DAY_2),
            order(5, "tied"),
            order(6, "tied", status=None),
            order(7, "tied "),
        ]
        assert report("duplicate_order_keys", bronze_orders=orders) == [
            (None, 2, 1, 1, DAY_1, DAY_1, False),
            ("changed", 3, 2, 2, DAY_1, DAY_2, False),
            ("tied", 2, 1, 2, DAY_1, DAY_1, True),
        ]

    def test_orders_gate_history(self, report):
        orders = [
            *[order(1, "a", 0.0)] * 2,
            order(2, "a", None, ingested_at=DAY_2),
            order(3, None, -1.0, ingested_at=DAY_2),
            order(4, None, 1.0, ingested_at=DAY_2),
            order(5, "b", -0.01, ingested_at=DAY_3),
        ]
        assert report("orders_gate_history", bronze_orders=orders) == [
            (DAY_1, 2, 1, 1, False, None),
            (DAY_2, 5, 2, 0, True, DAY_2),
            (DAY_3, 6, 3, 1, False, DAY_2),
        ]

    def test_order_load_lateness(self, report):
        delays = [0, 1, 86_400, 86_400.5, -0.5]
        orders = [
            order(n, str(n), order_timestamp=later(-d)) for n, d in enumerate(delays)
        ]
        orders += [order(6, "0", ingested_at=DAY_3), order(7, None, ingested_at=DAY_3)]
        orders.append(order(8, "undated", order_timestamp=None, ingested_at=DAY_2))
        assert report("order_load_lateness", bronze_orders=orders) == [
            (date(2026, 3, 1), 5, 0, 1, 1, 43_200.5, 86_400.5),
            (date(2026, 3, 2), 1, 1, 0, 0, None, None),
        ]

    def test_order_amount_outliers(self, report):
        amounts = [1.0, 2.0, 2.0, 4.0, 40.0, 41.0, 0.0, -9.0, None]
        orders = [
            order(n, str(n), amount, category=None) for n, amount in enumerate(amounts)
        ]
        orders += [
            order(20, "mended", 900.0, category=None),
            order(21, "mended", 500.0),
        ]
        assert report("order_amount_outliers", bronze_orders=orders) == [
            ("5", None, 41.0, 2.0, 20.5)
        ]

    def test_order_status_transitions(self, report):
        events = [("a", "new", 0), ("a", " NEW", 1), ("a", None, 2), ("a", "sent", 3)]
        events += [
            ("a", "new", 3),
            ("a", "sent", 4),
            ("b", "new", 0),
            ("b", "sent", 0.5),
        ]
        events += [("", "new", 0), ("", "lost", 1)]
        orders = [
            order(n, key, status=status, ingested_at=later(3600 * hours))
            for n, (key, status, hours) in enumerate(events)
        ]
        assert report("order_status_transitions", bronze_orders=orders * 2) == [
            ("NEW", "SENT", 3, 2, 1.5),
            ("SENT", "NEW", 1, 1, 0.0),
        ]

    def test_channel_reconciliation(self, report):
        web_rows = [
            ("a", 9.0),
            (" a", 1.0),
            ("b", 1.0),
            ("c", None),
            ("d", None),
            ("e", 1.0),
            ("", 1.0),
        ]
        sheet_rows = [
            ("a\t", 1.004),
            ("b", 1.01),
            ("c", None),
            ("d", 0.0),
            ("E", None),
            (None, 1.0),
        ]
        assert report(
            "channel_reconciliation",
            bronze_orders=[order(n, *row) for n, row in enumerate(web_rows)],
            sheet_orders=[sheet_entry(n, *row) for n, row in enumerate(sheet_rows)],
        ) == [
            ("E", None, None, "sheet_only"),
            ("a", 1.0, 1.004, "agree"),
            ("b", 1.0, 1.01, "differ"),
            ("c", None, None, "agree"),
            ("d", None, 0.0, "differ"),
            ("e", 1.0, None, "web_only"),
        ]

    def test_sheet_layer_reconciliation(self, report):
        entries = [
            sheet_entry(1, "a", 1.0, category=None),
            *[sheet_entry(2, "a", 2.0, category=" Books")] * 2,
            sheet_entry(3, "b", 4.0),
            sheet_entry(4, "b", -8.0),
            sheet_entry(5, None, None),
        ]
        assert report("sheet_layer_reconciliation", sheet_orders=entries) == [
            (None, 1, 1, 0, 0, 1.0, 1.0, 0.0, 0.0),
            ("Books", 5, 2, 2, 1, 0.0, 6.0, -8.0, 2.0),
        ]

    def test_payload_field_drift(self, report):
        payload_over_spark_limit = f'[{{"id": "7", "a": {{"b": [{"9" * 1200}]}}}}]'
        pages = [
            make_page(
                1, [{"id": 1, "a": {"b": [{"c": 1}]}}, {"id": 2.5}, [{"x": 1}], None]
            ),
            make_page(2, [{"id": None}, {"id": 3, "ID": True}], DAY_2),
            *(
                make_page(page_id, payload_over_spark_limit, DAY_2)
                for page_id in (3, 4)
            ),
            make_page(5, [{"failed": 1}], http_status=500),
        ]
        assert report("payload_field_drift", user_payloads=pages) == [
            (DAY_1, "a", "object", 1, True),
            (DAY_1, "a.b", "array", 1, True),
            (DAY_1, "id", "number", 2, True),
            (DAY_2, "ID", "boolean", 1, True),
            (DAY_2, "a", "object", 2, False),
            (DAY_2, "a.b", "array", 2, False),
            (DAY_2, "id", "null", 1, True),
            (DAY_2, "id", "number", 1, False),
            (DAY_2, "id", "string", 2, True),
        ]


class TestQualityReports:
    def test_bronze_column_profile(self, report):
        cities = ["Ab", "Ab", " ab\n", "\xa0ab", "", "\t", "🏙" * 5, None]
        entries = [sheet_entry(n, None, city=city) for n, city in enumerate(cities)]
        rows = report("bronze_column_profile", sheet_orders=entries)
        profile = {row[:2]: row[2:] for row in rows}
        assert len(profile) == 18
        assert profile["sheet_orders", "city"] == (8, 1, 2, 2, 6, 4, 5)
        assert profile["sheet_orders", "order_id"] == (8, 8, 0, 0, 0, 0, None)
        assert profile["raw_users", "email"] == (0, 0, 0, 0, 0, 0, None)

    def test_declared_column_tests(self, report):
        users = [
            *[user(1, 0, "")] * 3,
            user(2, None, None),
            user(3, None, None),
            user(4, 5, " "),
        ]
        expected = [
            (0, "raw_users", "email", "unique", 1, "fail"),
            (1, "raw_users", "email", "unique", 1, "fail"),
            (2, "raw_users", "email", "not_null", 2, "fail"),
            (3, "raw_users", "id", "positive", 3, "fail"),
            (4, "sheet_orders", "amount", "positive", 0, "pass"),
            (5, "raw_users", "email", "positive", None, "error"),
            (6, "raw_users", "Email", "unique", None, "error"),
            (7, "order_log", "amount", "positive", None, "error"),
        ]
        columns = ("test_id", "table_name", "column_name", "test_kind")
        tests = [dict(zip(columns, row)) for row in expected]
        assert (
            report("declared_column_tests", raw_users=users, column_tests=tests)
            == expected
        )

    def test_sheet_gate_report(self, report):
        entries = [
            sheet_entry(1, "a", order_date=" 2024-02-29\n"),
            sheet_entry(2, " a", order_date=None),
            sheet_entry(3, None, order_date="2026-02-29"),
            *[sheet_entry(4, None, None)] * 2,
            sheet_entry(5, "A", 0.0, order_date=""),
        ]
        assert report("sheet_gate_report", sheet_orders=entries) == [
            ("bronze", "bad_amounts", 3, False),
            ("bronze", "bad_dates", 2, False),
            ("bronze", "repeated_ids", 2, False),
            ("silver", "bad_amounts", 0, True),
            ("silver", "bad_dates", 0, True),
            ("silver", "repeated_ids", 1, False),
        ]

    def test_users_gate_report(self, report):
        users = [
            *[user(9, 0, None)] * 2,
            user(2, 0, "None", 2),
            user(3, 1, ""),
            user(4, 1, None),
        ]
        users += [user(5, None, None), user(6, None, "a"), user(7, 2, "a")]
        assert report("users_gate_report", raw_users=users) == [
            ("all_loads", "null_emails", 3, False),
            ("all_loads", "null_ids", 0, True),
            ("all_loads", "repeated_ids", 2, False),
            ("all_loads", "surplus_rows", 3, False),
            ("bronze", "null_emails", 4, False),
            ("bronze", "null_ids", 2, False),
            ("bronze", "repeated_ids", 2, False),
            ("bronze", "surplus_rows", 5, False),
            ("latest", "null_emails", 1, False),
            ("latest", "null_ids", 0, True),
            ("latest", "repeated_ids", 0, True),
            ("latest", "surplus_rows", 0, True),
        ]


class TestAccessReviews:
    @pytest.fixture
    def inputs(self) -> dict:
        request_rows = [
            ("ada", "shop", "gold", "kpis", "SELECT"),
            ("ada", "shop", "silver", "users", "SELECT"),
            ("ada", "shop", "silver", "users", "select"),
            ("adam", "shop", "gold", "kpis", "SELECT"),
            ("bob", "shop", "gold", "kpis", "INSERT"),
            ("bob", "shop", "gold", None, None),
            (None, "other", "gold", "kpis", "SELECT"),
        ]
        columns = (
            "user_name",
            "catalog_name",
            "schema_name",
            "table_name",
            "privilege",
        )
        requests = [
            {"request_id": n, "requested_at": later(n), **dict(zip(columns, request))}
            for n, request in enumerate(request_rows)
        ]
        roles = [
            ("ada", "analyst"),
            ("ada", "auditor"),
            ("adam", "engineer"),
            ("bob", "admin"),
        ]
        return {
            "access_requests": requests * 2,
            "account_roles": [
                {"user_name": user_name, "role_name": role} for user_name, role in roles
            ],
            "access_rules": [
                rule(1, "catalog", ["ALL"], user="ada|bob", catalog="shop"),
                rule(2, "table", [], user="bob", schema="silver"),
                rule(3, "table", ["UPDATE", "INSERT"], user="bob"),
                rule(4, "table", ["SELECT"]),
                rule(5, "table", ["DELETE"], user="ada"),
                rule(6, "schema", ["OWNERSHIP"], user="nobody"),
                rule(7, "catalog", ["ALL"], "proposed"),
                rule(8, "table", ["SELECT", "INSERT"], "proposed", schema="gold"),
            ],
        }

    def test_effective_privileges(self, report, inputs):
        assert report("effective_privileges", **inputs) == [
            ("ada", "shop", "gold", "kpis", "SELECT"),
            ("ada", "shop", "silver", "users", "SELECT"),
            ("bob", "shop", "gold", "kpis", "INSERT,UPDATE"),
        ]

    def test_access_rule_usage(self, report, inputs):
        assert report("access_rule_usage", **inputs) == [
            (1, "catalog", 5, 5, later(5), "active"),
            (2, "table", 0, 0, None, "unused"),
            (3, "table", 1, 1, later(4), "active"),
            (4, "table", 6, 5, later(6), "active"),
            (5, "table", 3, 0, None, "shadowed"),
            (6, "schema", 0, 0, None, "unused"),
        ]

    def test_access_rule_change_impact(self, report, inputs):
        assert report("access_rule_change_impact", **inputs) == [
            (None, "gold", "SELECT", 1, 1, 0),
            ("ada", "silver", "SELECT", 1, 0, 1),
            ("adam", "gold", "SELECT", 1, 1, 0),
        ]

    def test_role_rule_mismatches(self, report, inputs):
        assert report("role_rule_mismatches", **inputs) == [
            ("ada", "silver", 2, 1, 0),
            ("adam", "gold", 1, 0, 1),
            ("bob", "gold", 2, 0, 1),
        ]

    def test_access_audit_from_document(self, report, inputs):
        assert report("access_audit_from_document", **inputs) == [
            (0, "ada", "SELECT", 1, 3, "allowed"),
            (1, "ada", "SELECT", 1, 3, "allowed"),
            (2, "ada", "select", 1, 3, "object_denied"),
            (3, "adam", "SELECT", None, 3, "catalog_denied"),
            (4, "bob", "INSERT", 1, 2, "allowed"),
            (5, "bob", None, 1, None, "object_denied"),
            (6, None, "SELECT", None, 3, "catalog_denied"),
        ]


class TestTableHistory:
    def test_kpi_restatement(self, report):
        order_v1 = order(0, "a", 1.0)
        order_v2 = order(0, "a", 2.5)
        toy_order = order(0, None, category="toy")
        log = make_commit_rows(
            9, "2026-09-25", {1: order_v1, 2: order_v2, 3: toy_order}
        )
        log += make_commit_rows(
            4, "2026-09-25T00:00:00.000001", deletes={2: order_v2, 3: toy_order}
        )
        log += make_commit_rows(
            5, "2026-09-26", {4: order(0, "b", category=None, status="PENDING")}
        )
        assert report("kpi_restatement", order_log=log) == [
            (None, 0, 1, 0.0, 0.0, 0.0),
            ("BOOKS", 1, 1, 2.5, 1.0, -1.5),
            ("TOY", 1, 0, 10.0, 0.0, -10.0),
        ]

    def test_orders_load_restatement(self, report):
        loaded = [order(1, "moves", 1.0), order(2, "newer", 2.0, ingested_at=DAY_3)]
        pending = [
            batch_record(3, "moves", 4.0, category=None),
            batch_record(4, "newer", 99.0),
        ]
        assert report(
            "orders_load_restatement", bronze_orders=loaded, order_batches=pending
        ) == [
            (None, 0, 1, 0.0, 4.0, 4.0),
            ("BOOKS", 2, 1, 3.0, 2.0, -1.0),
        ]

    def test_delete_incident_report(self, report):
        duplicate = order(0, None, 1.5)
        deleted_twice = order(0, "twice", 100.0)
        duplicates = dict.fromkeys((1, 2, 3), duplicate)
        log = make_commit_rows(50, "2026-01-01", duplicates | {4: deleted_twice})
        log += make_commit_rows(
            40, "2026-01-02", deletes=duplicates | {4: deleted_twice}
        )
        log += make_commit_rows(30, "2026-01-03", {5: duplicate, 6: deleted_twice})
        log += make_commit_rows(
            20, "2026-01-04", {7: duplicate}, deletes={5: duplicate, 6: deleted_twice}
        )
        assert report("delete_incident_report", order_log=log) == [
            (20, utc_timestamp("2026-01-04"), 30, 2, 2, 101.5, 1, 100.0),
            (40, utc_timestamp("2026-01-02"), 50, 4, 4, 104.5, 2, 3.0),
        ]
