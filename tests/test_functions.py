import json
import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from smeltery.functions import money, text, times
from smeltery.functions.json_values import preserve_number_format, parse_json_array
from smeltery.session import create_literal_df
from smeltery.sources import large_json
from tests.support.inputs import utc_timestamp


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function and maps each input to its result."""

    def evaluate(column_fn, values, data_type="string") -> dict:
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(
            zip(values, df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist())
        )

    return evaluate


def test_trim_strips_only_spaces_tabs_and_line_endings(apply):
    expected = {" \ta b\r\n": "a b", "\xa0a\f": "\xa0a\f", " \n": "", None: None}
    assert apply(text.trim_text, expected) == expected


def test_normalization_uses_full_unicode_case_mapping(apply):
    values = [" straße ", "İı", "ΟΔΟΣ", "ǆ ёж"]
    assert apply(text.normalize_upper, values) == {v: v.strip().upper() for v in values}
    assert apply(text.normalize_lower, values) == {v: v.strip().lower() for v in values}


def test_folder_keys_do_not_collide_on_case_insensitive_storage(apply):
    values = [
        None,
        "",
        "none",
        "a",
        "A",
        "a/b",
        "a_b",
        "\xe9",
        "e\u0301",
        "x" * 999,
        "x" * 998,
    ]
    keys = list(apply(text.folder_key, values).values())
    assert len({key.lower() for key in keys}) == len(values)
    assert all(key.isascii() and "/" not in key and len(key) < 100 for key in keys)


def test_parse_date_requires_valid_date_in_strict_format(apply):
    invalid_dates = [
        "2026-02-29",
        "2026-9-1",
        "2026-09",
        "2026-09-01\n",
        "2026-09-01T00",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert apply(times.parse_date, expected) == expected


def test_parse_instant_requires_timezone_and_ignores_session_timezone(apply):
    expected = {
        "2026-03-08 02:30:00 UTC": utc_timestamp("2026-03-08T02:30"),
        "2026-01-01 01:00:00 +05:30": utc_timestamp("2025-12-31T19:30"),
        "2026-01-01 01:00:00": None,
        "2026-01-01 01:00:60 UTC": None,
        "2026-01-01 01:00:00 +25:00": None,
        " 2026-01-01 01:00:00 UTC": None,
    }
    assert apply(times.parse_instant, expected) == expected


def test_parse_local_time_accepts_up_to_microsecond_precision(apply):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000),
        "2026-03-08T02:30:00.1234567": None,
        "2026-03-08T02:30:00Z": None,
        "2026-03-08 02:30:00": None,
    }
    assert apply(times.parse_local_time, expected) == expected


def test_calendar_functions_use_utc(apply):
    iso_strings = [
        "2026-03-08T02:30:00.000000",
        "2026-02-01T00:00:00.000400",
        "1969-12-31T23:59:59.250000",
    ]
    timestamps = {utc_timestamp(value): value for value in iso_strings}
    assert apply(times.iso_text, timestamps, "timestamp") == timestamps
    assert apply(times.utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    assert apply(times.utc_month, timestamps, "timestamp") == {
        ts: f"{ts:%Y-%m}" for ts in timestamps
    }


def test_round_money_rounds_half_away_from_zero(apply):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.004999: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert apply(money.round_money, expected, "double") == expected


def round_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)


def test_sums_and_means_match_exact_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        rng.choices(range(-9999, 9999), k=rng.randrange(1, 9)) for _ in range(400)
    ]
    rows = [
        (group_id, units / 1000)
        for group_id, group in enumerate(groups)
        for units in group
    ]
    actual_df = (
        create_literal_df(spark, rows, "number int, amount double")
        .groupBy("number")
        .agg(money.money_sum("amount"), money.money_mean("amount"))
    )
    assert sorted(actual_df.collect()) == [
        (
            group_id,
            round_to_cents(Fraction(sum(g), 1000)),
            round_to_cents(Fraction(sum(g), 1000 * len(g))),
        )
        for group_id, g in enumerate(groups)
    ]


def test_mean_just_below_half_cent_rounds_down_for_large_counts(spark):
    order_count = 10**12
    total = money.exact_total(F.lit(1004999999999.99))
    assert (
        spark.range(1)
        .select(money.mean_from_total(total, F.lit(order_count)))
        .first()[0]
        == 1.0
    )


def test_extreme_amounts_can_be_added_and_retracted_without_precision_loss(spark):
    rows = [(1.005, 1), (1e30, 1), (3.3e47, 1), (3.3e47, -1), (1e30, -1)]
    amounts_df = create_literal_df(spark, rows, "amount double, weight int").coalesce(1)
    totals_df = amounts_df.agg(
        money.money_total("amount"), money.money_total("amount", F.col("weight"))
    )
    assert totals_df.collect() == [(6.6e47, 1.01)]


def array_length(payload: str) -> int | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    return len(value) if isinstance(value, list) else None


def test_json_array_validation_matches_strict_parser(apply):
    # Fuzz the parsers with a valid payload and randomly corrupted copies of it.
    valid_json = '[{"a": -1.50, "b\\"1.5": [0, 1e3, "x\\\\"], "c": {"d": null}}, true, "7.0", 12]'
    rng = random.Random(2)
    payloads = {valid_json, "", " [ ] ", "[1] x", "[1]]", "[1],[2]", "[NaN]", "{}"}
    for _ in range(4000):
        offset = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'[]{},:"\\ -.e015'])
        payloads.add(
            valid_json[:offset] + replacement + valid_json[offset + rng.randrange(3) :]
        )
    expected = {payload: array_length(payload) for payload in payloads}
    assert apply(lambda p: F.array_size(parse_json_array(p)), expected) == expected
    preprocessed_sizes = apply(
        lambda p: F.array_size(parse_json_array(preserve_number_format(p))), expected
    )
    assert preprocessed_sizes == expected
    reparsed = {payload: large_json.read_array(payload) for payload in payloads}
    assert {
        p: None if array is None else len(array) for p, array in reparsed.items()
    } == expected
