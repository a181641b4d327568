"""Non-blocking data quality reports and column profiling."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from smeltery.functions.text import normalize_lower, trim_text
from smeltery.models import sheets, users
from smeltery.operators.combine import union_all
from smeltery.operators.quality import (
    Check,
    check_not_null,
    check_positive,
    check_unique,
    count_violations,
    run_checks,
)
from smeltery.session import create_literal_df

CHECKS_BY_TEST_KIND = {
    "unique": partial(check_unique, skip_nulls=True),
    "not_null": check_not_null,
    "positive": check_positive,
}
_CHECK_RESULT_TYPE = "struct<model: string, check_name: string, violations: bigint>"


def sheet_gate_report(sheet_rows: DataFrame) -> DataFrame:
    """Run the spreadsheet quality checks on bronze and silver to show what cleaning removes."""
    layers = {
        "bronze": sheets.clean_entries(sheet_rows),
        "silver": sheets.silver_sheet_orders(sheet_rows),
    }
    return _run_checks_per_table(layers, sheets.silver_checks(), "layer")


def users_gate_report(raw_users: DataFrame) -> DataFrame:
    """Run the user quality checks on bronze, and on silver with and without deduplication.

    All checks derive from three aggregates per id, so the input is scanned and shuffled once.
    """
    is_email_null = F.isnull("email")
    counts_by_id = raw_users.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_email_null).alias("no_email"),
        F.max_by(is_email_null.cast("bigint"), F.struct(*users.RECORD_ORDER)).alias(
            "last_no_email"
        ),
    )
    has_id = F.isnotnull("id").cast("bigint")
    # Per-id (row count, null email count) for each model.
    counts_by_model = {
        "bronze": (F.col("rows"), F.col("no_email")),
        "all_loads": (has_id * F.col("rows"), has_id * F.col("no_email")),
        "latest": (has_id, has_id * F.col("last_no_email")),
    }
    result_structs = (
        F.struct(F.lit(model), F.lit(name), F.zeroifnull(F.sum(violations))).cast(
            _CHECK_RESULT_TYPE
        )
        for model, (row_count, null_email_count) in counts_by_model.items()
        for name, violations in {
            "surplus_rows": row_count - has_id,
            "repeated_ids": has_id * (row_count > 1).cast("bigint"),
            "null_ids": (1 - has_id) * row_count,
            "null_emails": null_email_count,
        }.items()
    )
    results = counts_by_id.agg(F.array(*result_structs).alias("report")).select(
        F.inline("report")
    )
    return results.withColumn("passed", F.col("violations") == 0)


def _run_checks_per_table(
    tables: Mapping[str, DataFrame], checks: list[Check], label_col: str
) -> DataFrame:
    return union_all(
        run_checks(df, checks).select(F.lit(name).alias(label_col), "*")
        for name, df in tables.items()
    )


def run_declared_tests(tests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the column tests in ``tests``, reporting ``error`` for any not applicable to ``tables``.

    Declared tests are joined to the set of tests the schemas support, so the work is bounded by
    the number of columns and duplicate declarations run only once.
    """
    spark = tests.sparkSession
    join_keys = ["table_name", "column_name", "test_kind"]
    supported_tests = [
        (table, field.name, kind)
        for table, df in tables.items()
        for field in df.schema
        for kind in CHECKS_BY_TEST_KIND
        if kind != "positive" or isinstance(field.dataType, NumericType)
    ]
    check_lookup = create_literal_df(
        spark,
        [(*test, str(index)) for index, test in enumerate(supported_tests)],
        "table_name string, column_name string, test_kind string, check_name string",
    )
    joined = tests.join(check_lookup, join_keys, "left")

    checks_by_table = {table: [] for table in tables}
    for table, column, kind, name in (
        joined.select(*check_lookup.columns).dropna().distinct().collect()
    ):
        checks_by_table[table].append(
            CHECKS_BY_TEST_KIND[kind](name, _quote_identifier(column))
        )
    empty_df = create_literal_df(
        spark, [], "check_name string, violations bigint, tested_rows bigint"
    )
    table_results = (
        count_violations(tables[table], checks)
        for table, checks in checks_by_table.items()
        if checks
    )
    results = union_all([empty_df, *table_results])

    violations = F.col("violations")
    outcome = (
        F.when(violations == 0, "pass").when(violations > 0, "fail").otherwise("error")
    )
    return joined.join(results, "check_name", "left").select(
        "test_id", *join_keys, "tested_rows", "violations", outcome.alias("outcome")
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's string columns, measuring the effect of trimming and lowercasing."""
    return union_all(
        _profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile all string columns in one scan, pre-aggregating so each value is normalized once."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.unpivot(
        [], list(map(_quote_identifier, string_cols)), "column_name", "value"
    )
    # A zero-count row per column keeps it in the profile even when the table is empty.
    placeholders = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in string_cols],
        "column_name string, value string, n int",
    )
    value_counts = (
        unpivoted.withColumn("n", F.lit(1))
        .unionByName(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
    )
    is_padded = trim_text("value") != F.col("value")
    normalized_stats = value_counts.groupBy(
        "column_name", normalize_lower("value").alias("cleaned")
    ).agg(
        F.sum("n").alias("n"),
        _count_rows_where(is_padded).alias("padded"),
        F.count("value").alias("spellings"),
        F.max(F.length("value")).alias("length"),
    )
    return normalized_stats.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        _count_rows_where(F.isnull("cleaned")).alias("null_count"),
        _count_rows_where(F.col("cleaned") == "").alias("blank_count"),
        F.sum("padded").alias("padded_count"),
        F.sum("spellings").alias("distinct_count"),
        F.count("cleaned").alias("distinct_cleaned"),
        F.max("length").alias("max_length"),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
