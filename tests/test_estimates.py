"""Compare approximate aggregates with exact results and validate ML model quality."""

import bisect

import numpy as np
import pytest

from smeltery.learning import failure_risk, segments
from smeltery.learning.forecast import category_revenue_forecast
from smeltery.queries import learning, revenue
from smeltery.queries import sql_parts as sql
from smeltery.sources.inputs import read_input
from tests.support.compare import assert_same_table, connect
from tests.support.inputs import DAY_1, DAY_2, order, table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {row[0]: tuple(row[1:]) for row in rows}


def assert_estimates_close(actual: dict, exact: dict) -> None:
    """Assert that each key's first value is exact and the rest are off by at most 5% or 2."""
    assert actual.keys() == exact.keys()
    for key, (count, *distinct_counts) in exact.items():
        approx_counts = (
            pytest.approx(n, rel=0.05, abs=min(n, 2)) for n in distinct_counts
        )
        assert actual[key] == (count, *approx_counts)


def test_monthly_and_cumulative_customer_counts_are_within_tolerance(spark, input_dir):
    exact = connect(input_dir).execute(f"""
        WITH visits AS (
            SELECT {sql.utc_month("order_timestamp")} AS month,
                {sql.utc_date("order_timestamp")} AS day, {sql.CUSTOMER_KEY} AS customer
            FROM bronze_orders WHERE day IS NOT NULL AND customer IS NOT NULL)
        SELECT month, count(DISTINCT day), count(DISTINCT customer),
            (SELECT count(DISTINCT customer) FROM visits earlier WHERE earlier.month <= v.month)
        FROM visits v GROUP BY month""")
    actual_df = revenue.approx_monthly_customers(spark, input_dir)
    assert_estimates_close(
        index_by_key(actual_df.collect()), index_by_key(exact.fetchall())
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, input_dir):
    exact = connect(input_dir).execute(f"""
        SELECT {sql.upper("category")}, list(amount ORDER BY amount) FROM {sql.orders()}
        WHERE {sql.IS_DELIVERED} AND amount IS NOT NULL GROUP BY 1""")
    amounts_by_category = dict(exact.fetchall())
    actual = index_by_key(
        revenue.approx_order_value_quantiles(spark, input_dir).collect()
    )
    assert actual.keys() == amounts_by_category.keys()
    for category, (count, *estimates) in actual.items():
        amounts = amounts_by_category[category]
        tolerance = 0.001 * count + 1
        assert count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_forecast_matches_least_squares_fit(spark):
    day, rng = DAY_2 - DAY_1, np.random.default_rng(6)
    revenue_by_day = rng.integers(0, 4, 23) * 25.5
    revenue_by_day[[0, -1]] = 10
    rows = [
        order(
            n,
            str(n),
            amount,
            order_timestamp=DAY_1 + n * day,
            ingested_at=DAY_1 + n * day,
        )
        for n, amount in enumerate(revenue_by_day)
    ]
    rows.append(order(99, "too early", 1e6, order_timestamp=DAY_1 - day))
    day_offsets = np.arange(23 + 28)
    design_matrix = np.column_stack([day_offsets, np.eye(7)[day_offsets % 7]])
    expected = (
        design_matrix[23:] @ np.linalg.lstsq(design_matrix[:23], revenue_by_day)[0]
    )

    actual = sorted(
        category_revenue_forecast(table(spark, "bronze_orders", rows)).collect()
    )
    assert [row.forecast_date for row in actual] == [
        (DAY_1 + n * day).date() for n in day_offsets[23:]
    ]
    assert [row.forecast_revenue for row in actual] == pytest.approx(expected, abs=1e-9)
    assert category_revenue_forecast(table(spark, "bronze_orders", rows[:13])).isEmpty()


def test_failure_model_outperforms_base_rate_on_holdout_set(lake, sample_dir):
    bronze_df = read_input(lake.spark, sample_dir, "bronze_orders")
    scores_df = failure_risk.train_and_score(lake, bronze_df, learning.TRAINING_CUTOFF)
    conn = connect(sample_dir)
    conn.execute(f"""
        CREATE VIEW labelled AS SELECT order_id,
            CASE WHEN status IN ('CANCELLED', 'RETURNED') THEN 1
                WHEN status = 'COMPLETED' THEN 0 END AS label,
            label IS NOT NULL AND order_timestamp < {sql.timestamp_literal(learning.TRAINING_CUTOFF)} AS trains
        FROM {sql.orders()}""")
    expected = conn.sql("SELECT order_id, label FROM labelled WHERE trains IS NOT TRUE")
    assert_same_table(
        scores_df.select("order_id", "label").toArrow(), expected.to_arrow_table()
    )

    ((base_rate,),) = conn.execute(
        "SELECT avg(label) FROM labelled WHERE trains"
    ).fetchall()
    labels, probabilities = np.array(
        scores_df.select("label", "failure_probability").dropna().collect()
    ).T
    loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probabilities, base_rate)
    )
    assert loss <= 0.96 * baseline_loss
    metrics = lake.read(failure_risk.EVALUATION).first()
    assert (metrics.log_loss, metrics.baseline_log_loss) == pytest.approx(
        (loss, baseline_loss)
    )


def test_scores_outliers_and_unseen_values_independently_of_status(lake):
    rows = [order(0, "the only one to learn from")]
    for amount in (None, -1.0, 1e20):
        for status in ("CANCELLED", "COMPLETED", None):
            overrides = {
                "category": None,
                "payment_method": "shells",
                "order_timestamp": None,
            }
            rows.append(
                order(len(rows), str(len(rows)), amount, status=status, **overrides)
            )
    scores_df = failure_risk.train_and_score(
        lake, table(lake.spark, "bronze_orders", rows), DAY_2
    )
    distinct_scores = (
        scores_df.select("amount", "failure_probability").distinct().collect()
    )
    assert scores_df.count() == 9 and len(distinct_scores) == 3
    assert all(0 < probability < 1 for _, probability in distinct_scores)


def test_segments_are_compact_and_match_nearest_centroid(lake, sample_dir):
    bronze_df = read_input(lake.spark, sample_dir, "bronze_orders")
    rfm_df = segments.buying_habits(bronze_df, learning.SEGMENTS_AS_OF)
    assignments = segments.segment_customers(lake, rfm_df).toArrow()
    expected = connect(sample_dir).sql(f"""
        SELECT {sql.CUSTOMER_KEY} AS customer_email,
            CAST(greatest(DATE '2026-10-01' - {sql.utc_date("max(order_timestamp)")}, 0) AS INTEGER)
                AS recency_days,
            count(*) AS order_count, {sql.REVENUE} AS revenue
        FROM {sql.orders()}
        WHERE {sql.IS_DELIVERED} AND amount > 0 AND order_timestamp IS NOT NULL
            AND {sql.CUSTOMER_KEY} IS NOT NULL
        GROUP BY 1""")
    assert_same_table(assignments.drop_columns("segment"), expected.to_arrow_table())

    features = np.log1p(
        np.column_stack([assignments[name] for name in segments.MEASURES])
    )
    features, labels = (features - features.mean(0)) / features.std(0), assignments[
        "segment"
    ].to_numpy()
    centroids = np.array(
        [features[labels == segment_id].mean(0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.5 * (features**2).sum()
    )

    stored_centroids = sorted(lake.read(segments.CENTRES).collect())
    assert [row.customers for row in stored_centroids] == list(np.bincount(labels))
    assert np.allclose([row.centre for row in stored_centroids], centroids)


def test_identical_customers_share_a_segment(lake):
    rows = [order(n, str(n), customer_email=f"{n}@shop.example") for n in range(3)]
    rfm_df = segments.buying_habits(
        table(lake.spark, "bronze_orders", rows), DAY_2.date()
    )
    assert [
        row.segment for row in segments.segment_customers(lake, rfm_df).collect()
    ] == [0] * 3
