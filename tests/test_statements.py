"""Compare every query with its reference SQL on realistic, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache

import pyarrow.compute as pc
import pytest

from smeltery.queries import all_queries, get_reference_sql
from tests.support.compare import assert_same_table, connect

QUERIES = all_queries()

# Columns the reference SQL may omit because they depend on processing time or file layout.
PROCESSING_TIME_COLUMNS = {
    "calculated_at",
    "exported_at",
    "ingested_at",
    "last_calculated_at",
    "processed_at",
    "transformed_at",
}
LAYOUT_COLUMNS = {"file_count", "total_bytes", "files_before", "files_after"}
# Approximate aggregates, ML models and user scripts are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_monthly_customers",
    "approx_order_value_quantiles",
    "customer_segments",
    "layer_sql_scripts",
    "order_failure_model",
}
SORTED_BY = {
    "orders_to_gold": ("total_revenue", "descending"),
    "revenue_report": ("total_revenue", "descending"),
    "all_snapshots": ("committed_at", "descending"),
    "latest_snapshots": ("committed_at", "descending"),
    "newest_order_loads": ("ingested_at", "descending"),
    "customer_revenue_ranking": ("revenue_rank", "ascending"),
}

STARTED_AT = datetime.now(UTC)
database_for = cache(connect)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, which run concurrently because each is small."""

    def run_query(name: str, input_dir: str):
        return QUERIES[name](spark, input_dir).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [item.callspec.params for item in module_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["inputs"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["inputs"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(request, results, name, inputs):
    actual = results[name, inputs].result()
    reference_sql = get_reference_sql(QUERIES[name])
    assert (reference_sql is None) == (name in QUERIES_WITHOUT_SQL)
    if reference_sql is None:
        assert (actual.num_rows == 0) == (inputs == "empty_dir")
        return

    expected = (
        database_for(request.getfixturevalue(inputs))
        .sql(reference_sql)
        .to_arrow_table()
    )
    extra_columns = set(actual.column_names) - set(expected.column_names)
    assert extra_columns <= PROCESSING_TIME_COLUMNS | LAYOUT_COLUMNS
    assert_same_table(actual.drop_columns(list(extra_columns)), expected)

    for column in extra_columns & PROCESSING_TIME_COLUMNS:
        times = set(actual[column].to_pylist())
        assert len(times) <= 1 and all(
            STARTED_AT <= time <= datetime.now(UTC) for time in times
        )
    for column in extra_columns & LAYOUT_COLUMNS:
        assert all(value > 0 for value in actual[column].to_pylist())
    if name in SORTED_BY:
        assert pc.sort_indices(actual, [SORTED_BY[name]]).to_pylist() == list(
            range(len(actual))
        )
