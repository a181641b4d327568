"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from smeltery.operators import combine
from smeltery.plans import sheets
from smeltery.queries import all_queries
from smeltery.session import new_scratch_path
from smeltery.sources import payloads
from smeltery.tables.declared import SILVER_SHEETS
from tests.support.inputs import make_api_user, make_page, table


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, as_on_a_cluster):
    def explain(query) -> str:
        df = (
            all_queries()[query](spark, awkward_dir)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_orders_are_deduplicated_before_their_only_large_shuffle(plan_of):
    plan = plan_of("gold_financial_kpis")
    assert get_plan_operators(plan).index("WindowGroupLimit") < get_plan_operators(
        plan
    ).index("Exchange")
    assert get_plan_operators(plan).count("Exchange") == 2
    assert "customer_name" not in re.search("ReadSchema: .*", plan)[0]


def test_amount_filter_is_not_pushed_below_deduplication(plan_of):
    assert "GreaterThan(amount" not in plan_of("sheet_orders_with_origin")


def test_time_travel_filters_are_pushed_down_to_scans(plan_of):
    pushed_filters = re.findall("PushedFilters: .*", plan_of("read_as_of"))
    assert len(pushed_filters) == 2
    for filters in pushed_filters:
        assert "LessThanOrEqual(committed_at" in filters and "EqualTo(row_op" in filters


def test_deletes_are_broadcast_only_within_row_threshold(plan_of, monkeypatch):
    assert "Exchange" not in get_plan_operators(plan_of("read_as_of"))
    monkeypatch.setattr(combine, "BROADCAST_ROWS", 0)
    assert "BroadcastExchange" not in get_plan_operators(plan_of("read_as_of"))


def test_channel_reconciliation_uses_one_shuffle(plan_of):
    assert get_plan_operators(plan_of("channel_reconciliation")).count("Exchange") == 1


def test_subtotals_shuffle_customers_once_rather_than_at_each_grain(plan_of):
    plan = re.sub(r"#\d+L?", "", plan_of("revenue_subtotals"))
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert [keys for keys in shuffle_keys if "customer" in keys] == ["customer"]
    assert (
        "partial_collect_set" in plan
        and "BroadcastExchange" not in get_plan_operators(plan)
    )


def test_latest_snapshots_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in get_plan_operators(plan_of("latest_snapshots"))


def test_typical_pages_are_parsed_once_without_python_udfs(spark, plan_of):
    pages_df = table(
        spark, "user_payloads", [make_page(1, [make_api_user(1)]), make_page(2, "[{")]
    ).repartition(2)
    parsed = payloads.parse_pages(pages_df)
    spark_parsed_df = payloads.parse_with_spark(pages_df, payloads.API_USER)
    plans = "".join(
        map(plan_of, [spark_parsed_df, parsed.users(), parsed.rejected_pages()])
    )
    assert plans.count("parseJson") == 1 and "Python" not in plans


@pytest.mark.parametrize("query", ["users_gate_report", "top_cities_by_sales"])
def test_report_scans_source_table_once(plan_of, query):
    assert get_plan_operators(plan_of(query)).count("Scan") == 1


def test_last_city_deduplicates_before_sort_aggregate(plan_of):
    operators = get_plan_operators(plan_of("last_city_by_category"))
    assert operators.index("HashAggregate") < operators.index("SortAggregate")


def test_read_city_uses_partition_pruning(lake, plan_of):
    lake.ensure(SILVER_SHEETS)
    plan = plan_of(sheets.read_city(lake, "a/b"))
    assert re.search(r"PartitionFilters: .*city_key#\d+ = a_b-", plan)


@pytest.mark.parametrize(
    "query",
    [
        "access_rule_usage",
        "category_revenue_forecast",
        "effective_privileges",
        "payload_load_report",
        "revenue_by_user_city",
        "snapshot_diff",
    ],
)
def test_large_inputs_avoid_broadcasts_cross_joins_and_python_udfs(
    plan_of, monkeypatch, query
):
    monkeypatch.setattr(combine, "BROADCAST_ROWS", 0)
    assert not re.findall(
        "Broadcast|Cartesian|Python|Arrow", " ".join(get_plan_operators(plan_of(query)))
    )


def test_cluster_never_falls_back_to_local_scratch_directory():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert new_scratch_path(session, "edges").startswith(
        "hdfs:///scratch/smeltery/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "edges")
