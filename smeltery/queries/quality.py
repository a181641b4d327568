"""Individual data quality checks and full quality reports for the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.models import users
from smeltery.operators import quality
from smeltery.operators.dedup import duplicate_keys
from smeltery.plans import orders as orders_job
from smeltery.plans.model_tests import check_stored_models, load_standard_test_config
from smeltery.plans.runs import gate_may_fail
from smeltery.plans.sheets import run_models
from smeltery.plans.users import build_models
from smeltery.queries import sql_parts as sql
from smeltery.reports import checks
from smeltery.schemas import INPUTS, STRING
from smeltery.session import run_in_parallel, create_literal_df
from smeltery.sources.inputs import read_raw_input, read_input, read_sheet_history
from smeltery.tables.lake import Lake

BRONZE_INPUTS = ("bronze_orders", "sheet_orders", "raw_users")


def _read_bronze_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw_input(spark, input_dir, name) for name in BRONZE_INPUTS}


def _build_count_sql(relation: str, condition: str) -> str:
    return f"SELECT count(*) FROM {relation} WHERE {condition}"


def sheet_gate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the spreadsheet quality checks before and after cleaning."""
    return checks.sheet_gate_report(read_sheet_history(spark, input_dir))


SHEET_GATE_REPORT_SQL = " UNION ALL ".join(
    sql.check_result_row(name, violations_sql, f"'{layer}' AS layer,")
    for layer, relation in {
        "bronze": "sheet_orders",
        "silver": sql.sheet_silver(),
    }.items()
    for name, violations_sql in {
        "repeated_ids": sql.repeated(relation, sql.trim("order_id")),
        "bad_amounts": _build_count_sql(relation, "amount IS NULL OR amount <= 0"),
        "bad_dates": _build_count_sql(relation, sql.IS_INVALID_SHEET_DATE),
    }.items()
)


def users_gate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the user quality checks on bronze, and on silver with and without deduplication."""
    return checks.users_gate_report(read_input(spark, input_dir, "raw_users"))


_USER_MODELS = {
    "bronze": "raw_users",
    "all_loads": sql.USER_ROWS,
    "latest": sql.LATEST_USERS,
}
USERS_GATE_REPORT_SQL = " UNION ALL ".join(
    sql.check_result_row(name, violations_sql, f"'{model}' AS model,")
    for model, relation in _USER_MODELS.items()
    for name, violations_sql in {
        "surplus_rows": f"SELECT count(*) - count(DISTINCT id) FROM {relation}",
        "repeated_ids": sql.repeated(f"{relation} WHERE id IS NOT NULL", "id"),
        "null_ids": _build_count_sql(relation, "id IS NULL"),
        "null_emails": _build_count_sql(relation, "email IS NULL"),
    }.items()
)


def declared_column_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the tests declared in the ``column_tests`` input against the bronze tables."""
    tests_df = read_input(spark, input_dir, "column_tests")
    return checks.run_declared_tests(
        tests_df, _read_bronze_tables(spark, input_dir)
    ).drop("tested_rows")


_ALL_COLUMN_TESTS = " UNION ALL ".join(
    f"SELECT '{table}', '{field.name}', '{test_kind}', ({violations_sql})"
    for table in BRONZE_INPUTS
    for field in INPUTS[table]
    for test_kind, violations_sql in {
        "unique": sql.repeated(f"{table} WHERE {field.name} IS NOT NULL", field.name),
        "not_null": _build_count_sql(table, f"{field.name} IS NULL"),
        "positive": _build_count_sql(table, f"{field.name} <= 0"),
    }.items()
    if test_kind != "positive"
    or field.dataType.simpleString() in ("int", "bigint", "double")
)
DECLARED_COLUMN_TESTS_SQL = f"""
    SELECT *, CASE WHEN violations = 0 THEN 'pass' WHEN violations > 0 THEN 'fail' ELSE 'error' END
        AS outcome
    FROM column_tests
    LEFT JOIN ({_ALL_COLUMN_TESTS}) results(table_name, column_name, test_kind, violations)
        USING (table_name, column_name, test_kind)"""


def declared_model_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the six silver and gold models and run their declared tests on the stored tables."""
    lake = Lake.scratch(spark)

    def build_orders() -> None:
        orders_job.build_silver(lake, read_input(spark, input_dir, "bronze_orders"))
        orders_job.publish_gold(lake)

    run_in_parallel(
        spark,
        build_orders,
        lambda: run_models(lake, read_sheet_history(spark, input_dir)),
        lambda: build_models(lake, read_input(spark, input_dir, "raw_users")),
    )
    return check_stored_models(lake, load_standard_test_config())


def _build_model_test_sql(
    model: str, model_sql: str, column: str, test_kind: str
) -> str:
    violation_queries = {
        "unique": sql.repeated(f"({model_sql}) WHERE {column} IS NOT NULL", column),
        "not_null": _build_count_sql(f"({model_sql})", f"{column} IS NULL"),
        "positive": _build_count_sql(f"({model_sql})", f"{column} <= 0"),
    }
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{test_kind}' AS test_kind, *,
            if(violations = 0, 'pass', 'fail') AS outcome
        FROM (SELECT count(*) AS tested_rows, ({violation_queries[test_kind]}) AS violations FROM ({model_sql}))"""


# Map each model to its query, key column and additional tests.
_AMOUNT_TESTS = [("amount", "positive"), ("amount", "not_null")]
_MODELS = {
    "silver.stg_users": (
        f"SELECT {sql.CLEAN_USER_COLUMNS} FROM {sql.USER_ROWS}",
        "user_id",
        [("email_address", "not_null")],
    ),
    "silver.orders_cleaned": (f"FROM {sql.orders()}", "order_id", _AMOUNT_TESTS),
    "silver.excel_orders_cleaned": (
        f"FROM {sql.sheet_silver()}",
        "order_id",
        _AMOUNT_TESTS,
    ),
    "gold.dim_users_summary": (
        f"SELECT {sql.CITY_COUNTS} FROM {sql.USER_ROWS} GROUP BY 1",
        "city",
        [],
    ),
    "gold.sales_financial_kpis": (sql.order_kpis(sql.orders()), "category", []),
    "gold.excel_sales_kpis": (sql.sheet_kpis(sql.sheet_silver()), "category", []),
}
DECLARED_MODEL_TESTS_SQL = " UNION ALL ".join(
    _build_model_test_sql(model, model_sql, *test)
    for model, (model_sql, key, extra_tests) in _MODELS.items()
    for test in [(key, "unique"), (key, "not_null"), *extra_tests]
)


def bronze_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile nulls, whitespace and distinct values for every bronze string column."""
    return checks.profile_text_columns(_read_bronze_tables(spark, input_dir))


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS null_count, count(*) FILTER ({sql.trim("v")} = '') AS blank_count,
        count(*) FILTER ({sql.trim("v")} <> v) AS padded_count, count(DISTINCT v) AS distinct_count,
        count(DISTINCT {sql.lower("v")}) AS distinct_cleaned,
        CAST(max(length(v)) AS INTEGER) AS max_length
    FROM (SELECT {field.name} AS v FROM {table})"""
    for table in BRONZE_INPUTS
    for field in INPUTS[table]
    if field.dataType == STRING
)


def nonpositive_order_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count web order rows with a non-positive amount."""
    check = quality.check_positive("nonpositive_amounts", "amount")
    return quality.run_checks(read_input(spark, input_dir, "bronze_orders"), [check])


NONPOSITIVE_ORDER_AMOUNTS_SQL = sql.check_result_row(
    "nonpositive_amounts", _build_count_sql("bronze_orders", "amount <= 0")
)


def bad_sheet_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count spreadsheet rows with a null or non-positive amount."""
    check = quality.check_positive_not_null("bad_amounts", "amount")
    return quality.run_checks(read_input(spark, input_dir, "sheet_orders"), [check])


BAD_SHEET_AMOUNTS_SQL = sql.check_result_row(
    "bad_amounts", _build_count_sql("sheet_orders", "amount IS NULL OR amount <= 0")
)


def redelivered_order_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count record IDs that appear more than once in the pending order batches."""
    check = quality.check_unique("repeated_records", "record_id")
    return quality.run_checks(read_input(spark, input_dir, "order_batches"), [check])


REDELIVERED_ORDER_RECORDS_SQL = sql.check_result_row(
    "repeated_records", sql.repeated("order_batches", "record_id")
)


def surplus_user_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the user row count minus the number of distinct user IDs."""
    check = quality.check_surplus_rows("surplus_rows", "id")
    return quality.run_checks(read_input(spark, input_dir, "raw_users"), [check])


SURPLUS_USER_ROWS_SQL = sql.check_result_row(
    "surplus_rows", "SELECT count(*) - count(DISTINCT id) FROM raw_users"
)


def null_user_emails(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count user rows with a null email address."""
    check = quality.check_not_null("null_emails", "email")
    return quality.run_checks(read_input(spark, input_dir, "raw_users"), [check])


NULL_USER_EMAILS_SQL = sql.check_result_row(
    "null_emails", _build_count_sql("raw_users", "email IS NULL")
)


def user_model_test_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the three column tests for the detailed user model."""
    silver_df = users.silver_users_detailed(read_input(spark, input_dir, "raw_users"))
    return quality.run_checks(silver_df, users.model_tests())


USER_MODEL_TEST_REPORT_SQL = " UNION ALL ".join(
    [
        sql.check_result_row("user_id_unique", sql.repeated(sql.USER_ROWS, "id")),
        sql.check_result_row(
            "user_id_not_null", _build_count_sql(sql.USER_ROWS, "id IS NULL")
        ),
        sql.check_result_row(
            "email_address_not_null", _build_count_sql(sql.USER_ROWS, "email IS NULL")
        ),
    ]
)


def users_gate_outcome(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the quality gate on the latest user records and return pass/fail and violation counts."""
    silver_df = users.silver_users(read_input(spark, input_dir, "raw_users"))
    with gate_may_fail() as violations:
        quality.enforce_quality_gate(
            silver_df, users.silver_checks(), "the latest users"
        )
    result_row = (not violations, violations["surplus_rows"], violations["null_emails"])
    return create_literal_df(
        spark, [result_row], "passed boolean, surplus_rows bigint, null_emails bigint"
    )


USERS_GATE_OUTCOME_SQL = f"""
    SELECT surplus_rows + null_emails = 0 AS passed, *
    FROM (
        SELECT count(*) - count(DISTINCT id) AS surplus_rows, count(*) - count(email) AS null_emails
        FROM {sql.LATEST_USERS})"""


def repeated_sheet_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate spreadsheet order IDs with their row counts."""
    return duplicate_keys(read_input(spark, input_dir, "sheet_orders"), ["order_id"])


REPEATED_SHEET_IDS_SQL = """
    SELECT order_id, count(*) AS row_count FROM sheet_orders GROUP BY 1 HAVING count(*) > 1"""
