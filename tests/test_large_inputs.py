"""Verify that large-input code paths produce the same results as the default paths."""

import pytest

from smeltery.operators import combine
from smeltery.queries import all_queries, get_reference_sql
from smeltery.reports.customers import customer_order_summary
from smeltery.reports.monitoring import order_status_transitions
from smeltery.sources.inputs import read_input
from tests.support.compare import assert_same_table, connect

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def assert_matches_reference_sql(actual_df, query_name: str, input_dir: str) -> None:
    expected = connect(input_dir).sql(get_reference_sql(all_queries()[query_name]))
    assert_same_table(actual_df.toArrow(), expected.to_arrow_table())


@pytest.mark.parametrize("report", [customer_order_summary, order_status_transitions])
def test_matches_reference_when_skewed_groups_are_split(spark, awkward_dir, report):
    bronze_df = read_input(spark, awkward_dir, "bronze_orders")
    assert_matches_reference_sql(
        report(bronze_df, large_rows=3), report.__name__, awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["silver_orders_upsert", "sheet_partition_reload", "rollback_to_snapshot"]
)
def test_matches_reference_when_changes_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(combine, "BROADCAST_ROWS", 1)
    assert_matches_reference_sql(
        all_queries()[name](spark, awkward_dir), name, awkward_dir
    )
