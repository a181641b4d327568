import itertools
import random
import statistics
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.operators import combine, near_match, quality
from smeltery.operators.combine import AffectedKeyFilter, repeat_rows
from smeltery.operators.components import connected_components
from smeltery.operators.dedup import dedup_latest
from smeltery.operators.near_match import match_within_one_edit
from smeltery.operators.ordered import (
    SLICE,
    RangePartitionedGroups,
    histogram,
    middle_values,
)
from smeltery.session import create_literal_df
from tests.support.compare import sort_rows, collect_sorted_rows


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    loads=st.lists(
        st.tuples(st.sampled_from([None, "", "a", " a", "A"]), st.integers(0, 2))
    ),
    partitions=st.integers(1, 5),
)
def test_dedup_ignores_partitioning_and_is_idempotent(spark, loads, partitions):
    rows = [(key, load, i) for i, (key, load) in enumerate(loads)]
    expected = sort_rows(
        {row[0]: row for row in sorted(rows, key=lambda row: row[1:])}.values()
    )
    df = create_literal_df(
        spark, rows * 2, "key string, load int, number int"
    ).repartition(partitions)
    deduped_df = dedup_latest(df, ["key"], ["load", "number"])
    assert (
        collect_sorted_rows(deduped_df)
        == collect_sorted_rows(dedup_latest(deduped_df, ["key"], ["load", "number"]))
        == expected
    )


def test_quality_gate_reports_violation_count_per_check(spark):
    rows = [(1, -1.0), (1, 0.0), (1, None), (None, 5.0), (None, 5.0)]
    checks = [
        quality.check_unique("repeated", "key"),
        quality.check_unique("repeated_values", "key", skip_nulls=True),
        quality.check_surplus_rows("surplus", "key"),
        quality.check_not_null("nulls", "key"),
        quality.check_positive("nonpositive", "amount"),
        quality.check_positive_not_null("unpriced", "amount"),
        quality.check_unique("repeated_amounts", "amount"),
        quality.check_positive("nonpositive_keys", "key"),
    ]
    with pytest.raises(
        quality.QualityGateError, match="for orders: .*surplus=4"
    ) as exc_info:
        quality.enforce_quality_gate(
            create_literal_df(spark, rows, "key int, amount double"), checks, "orders"
        )
    assert [exc_info.value.violations[check.name] for check in checks] == [
        2,
        1,
        4,
        2,
        2,
        3,
        1,
        0,
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = create_literal_df(
        spark, [("a", 1003), (None, 2), ("b", 0), ("c", -1)], "key string, n bigint"
    )
    repeated_df = repeat_rows(df, "n", chunk_size=10)
    rows = repeated_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.key for row in rows) == {"a": 1003, None: 2}
    assert max(Counter(row.task for row in rows).values()) < 300


@pytest.mark.parametrize(
    ("filter_words", "most_affected"), [(1, 5001), (100, 800), (10_000, 505)]
)
def test_affected_key_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, filter_words, most_affected
):
    monkeypatch.setattr(combine, "BROADCAST_ROWS", filter_words)
    keys = [(None,), *((str(i),) for i in range(5000))]
    df = create_literal_df(spark, keys, "key string")
    key_filter = AffectedKeyFilter(
        create_literal_df(spark, keys[:500], "id string"), ["id"]
    )
    affected = collect_sorted_rows(key_filter.affected(df, ["key"]))
    assert set(keys[:500]) <= set(affected) and len(affected) <= most_affected
    assert sort_rows(
        affected + collect_sorted_rows(key_filter.unaffected(df, ["key"]))
    ) == sort_rows(keys)


@pytest.fixture
def skewed_rows() -> list[tuple]:
    """Return ``(key, place, value)`` rows, about a third each for a hot key and the null key."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(150)}"]),
            position,
            rng.randrange(-5, 60),
        )
        for position in range(1500)
    ]


SKEWED_SCHEMA = "key string, place int, value int"


@pytest.mark.usefixtures("as_on_a_cluster")
class TestRangePartitionedGroups:
    def test_splits_only_large_groups_and_bounds_partition_size(
        self, spark, skewed_rows
    ):
        df = create_literal_df(spark, skewed_rows, SKEWED_SCHEMA)
        partitioned = RangePartitionedGroups.cut_large(
            df, ["key"], ["place"], large_rows=100
        )
        sizes = partitioned.rows.groupBy("key", SLICE).count().collect()
        assert {key for key, partition_id, _ in sizes if partition_id is not None} == {
            "hot",
            None,
        }
        assert max(size for *_, size in sizes) < 200

    @pytest.mark.parametrize("large_rows", [1, 100, 10**9])
    def test_preserves_all_rows_at_any_skew_threshold(
        self, spark, skewed_rows, large_rows
    ):
        rows = skewed_rows + [("hot", -1, 0)] * 900
        df = create_literal_df(spark, rows, SKEWED_SCHEMA)
        partitioned = RangePartitionedGroups.cut_large(
            df, ["key"], ["place"], large_rows
        )
        assert collect_sorted_rows(partitioned.rows.drop(SLICE)) == sort_rows(rows)

    def test_lag_spans_partitions_emptied_by_a_filter(self, spark, skewed_rows):
        df = create_literal_df(spark, skewed_rows, SKEWED_SCHEMA)
        actual = (
            RangePartitionedGroups.cut_large(df, ["key"], ["place"], large_rows=100)
            .with_previous("previous", F.col("place"))
            .where(~F.col("place").between(100, 1400))
            .with_previous("previous_kept", F.col("place"))
        )
        expected, previous, previous_retained = [], {}, {}
        for key, position, _ in skewed_rows:
            if not 100 <= position <= 1400:
                expected.append(
                    (key, position, previous.get(key), previous_retained.get(key))
                )
                previous_retained[key] = position
            previous[key] = position
        assert collect_sorted_rows(actual.rows.drop("value", SLICE)) == sort_rows(
            expected
        )

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_running_sums_span_partitions(self, spark, skewed_rows, keys):
        partitioned = RangePartitionedGroups.cut_all(
            create_literal_df(spark, skewed_rows, SKEWED_SCHEMA), keys, ["place"]
        )
        actual = partitioned.with_running_sums(value=F.col("value")).rows
        running_sums, totals = [], Counter()
        for key, position, value in skewed_rows:
            group = key if keys else "all"
            totals[group] += value
            running_sums.append((position, totals[group], group))
        expected = [
            (position, running_sum, totals[group])
            for position, running_sum, group in running_sums
        ]
        assert (
            collect_sorted_rows(actual.select("place", "running_value", "total_value"))
            == expected
        )
        assert partitioned.rows.select(SLICE).distinct().count() == 8

    def test_low_and_high_medians_are_exact(self, spark, skewed_rows):
        df = create_literal_df(
            spark, skewed_rows + [("hot", 0, None), ("void", 0, None)], SKEWED_SCHEMA
        )
        groups = defaultdict(list)
        for key, _, value in skewed_rows:
            groups[key].append(value)
        assert collect_sorted_rows(
            middle_values(histogram(df, ["key"], "value"))
        ) == sort_rows(
            (key, statistics.median_low(values), statistics.median_high(values))
            for key, values in groups.items()
        )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = range(1000, 1300)
    star = range(2000, 2500)
    cycle = [-5, 0, 2**62]
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], neighbor) for neighbor in star),
        *itertools.permutations(cycle, 2),
        (77, 77),
    ]
    actual = connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    assert collect_sorted_rows(actual) == sorted(
        (node, min(nodes), len(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for char_a in a:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_fuzzy_match_agrees_with_brute_force(spark):
    rng = random.Random(4)

    def make_person() -> tuple[str, str]:
        return rng.choice("xy"), "".join(
            rng.choices("aaé\U0001f600", k=rng.randrange(1, 8))
        )

    queries = [make_person() for _ in range(300)]
    reference = [(*make_person(), ref_id) for ref_id in range(200)]
    expected = []
    for block, name in set(queries):
        distances = [
            (edit_distance(name, n), ref_id) for b, n, ref_id in reference if b == block
        ]
        candidates = [match for match in distances if match[0] <= 1]
        distance, best_id = min(candidates, default=(None, None))
        expected.append((block, name, len(candidates), best_id, distance))
    actual = match_within_one_edit(
        create_literal_df(spark, queries, "block string, name string"),
        create_literal_df(spark, reference, "block string, name string, id bigint"),
    )
    assert collect_sorted_rows(actual) == sort_rows(expected)
    assert {row[-1] for row in expected} == {0, 1, None}


@pytest.mark.parametrize("crowded_share", [0, 0.05, 1000], ids=["all", "some", "none"])
def test_fuzzy_match_is_independent_of_skew_threshold(
    spark, monkeypatch, crowded_share
):
    monkeypatch.setattr(near_match, "CROWDED_SHARE", crowded_share)
    names = [
        "".join(name)
        for length in range(7)
        for name in itertools.product("ab", repeat=length)
    ]
    max_short_length = 2 * near_match.SHORT_HALF
    names += [
        "a" * length for length in range(max_short_length - 1, max_short_length + 4)
    ]
    reference = [("x", name, ref_id) for ref_id, name in enumerate(names) if ref_id % 3]
    expected = []
    for name in names:
        candidates = [
            (edits, ref_id)
            for _, n, ref_id in reference
            if (edits := edit_distance(name, n)) <= 1
        ]
        distance, best_id = min(candidates, default=(None, None))
        expected.append(("x", name, len(candidates), best_id, distance))
    actual = match_within_one_edit(
        create_literal_df(
            spark, [("x", name) for name in names], "block string, name string"
        ),
        create_literal_df(spark, reference, "block string, name string, id bigint"),
    )
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_only_high_frequency_buckets_are_flagged_as_skewed(spark):
    name_expr = "IF(id % 5 = 0, format_string('guest number %05d', id), left(md5(string(id)), 18))"
    halves_df = near_match._split_into_halves(
        spark.range(5000).selectExpr("'x' AS block", f"{name_expr} AS name")
    )
    guest_buckets_df = (
        halves_df.where("is_first AND name LIKE 'guest%'").select("bucket").distinct()
    )
    assert near_match._find_skewed_buckets(halves_df) == [
        row.bucket for row in guest_buckets_df.collect()
    ]


def test_fuzzy_match_handles_null_empty_and_duplicate_inputs(spark):
    queries = [
        ("x", None),
        ("x", ""),
        ("x", "a"),
        ("x", "a"),
        (None, "ab"),
        ("", "ab"),
        ("y", "ab"),
    ]
    reference = [
        ("x", None, 5),
        ("x", "", 6),
        ("x", "b", 1),
        ("x", "b", 1),
        (None, "abc", 2),
    ]
    reference += [("y", "ab", None), ("y", "ac", 3)]
    queries = create_literal_df(spark, queries, "block string, name string")
    reference = create_literal_df(
        spark, reference, "block string, name string, id bigint"
    )
    assert collect_sorted_rows(match_within_one_edit(queries, reference)) == [
        (None, "ab", 1, 2, 1),
        ("", "ab", 0, None, None),
        ("x", None, None, 5, 0),
        ("x", "", 4, 5, 0),
        ("x", "a", 4, 1, 1),
        ("y", "ab", 2, 3, 0),
    ]
    assert (
        collect_sorted_rows(match_within_one_edit(queries.limit(0), reference.limit(0)))
        == []
    )


def test_fuzzy_match_does_not_truncate_long_names(spark):
    name = "ab" * 1500
    reference = [
        ("x", name + "c", 1),
        ("x", name[:-1] + "c", 2),
        ("x", name[:-2] + "cc", 3),
    ]
    actual = match_within_one_edit(
        create_literal_df(spark, [("x", name)], "block string, name string"),
        create_literal_df(spark, reference, "block string, name string, id bigint"),
    )
    assert collect_sorted_rows(actual) == [("x", name, 2, 1, 1)]


def test_fuzzy_match_compares_very_long_names_fully_in_linear_time(spark):
    name = "".join(random.Random(4).choices("abé", k=200_000))
    reference_df = create_literal_df(
        spark, [("x", name, 7)], "block string, name string, id bigint"
    )
    queries = [("x", f"{name[:-1]}z"), ("x", f"z{name[1:-1]}z")]
    start_time = time.monotonic()
    actual = match_within_one_edit(
        create_literal_df(spark, queries, "block string, name string"), reference_df
    )
    assert collect_sorted_rows(actual.select("candidates", "id", "distance")) == [
        (0, None, None),
        (1, 7, 1),
    ]
    assert time.monotonic() - start_time < 90
