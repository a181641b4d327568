"""Column-level data quality tests for stored tables, configured in YAML.

models:
  - name: silver.orders_cleaned
    columns:
      - name: order_id
        tests: [unique, not_null]
"""

import json
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.reports.checks import run_declared_tests
from smeltery.schemas import COLUMN_TESTS
from smeltery.session import create_literal_df
from smeltery.tables.lake import Lake
from smeltery.tables.plain import LAYERS, Table

try:
    from yaml import safe_load
except ImportError:
    # Fall back to the JSON subset of YAML, which needs no extra dependency.
    safe_load = json.loads

MODEL_TEST_REPORT = Table("audit", "model_tests")


def load_standard_test_config() -> str:
    """Return the YAML test config for the six standard models."""
    return (
        resources.files(__package__)
        .joinpath("model_tests.yml")
        .read_text(encoding="utf-8")
    )


def parse_declared_tests(config_text: str) -> list[tuple[str, str, str]]:
    """Parse the config into deduplicated ``(model, column, kind)`` tuples."""
    try:
        tests = [
            (str(model["name"]), str(column["name"]), str(kind))
            for model in safe_load(config_text)["models"]
            for column in model.get("columns") or []
            for kind in column.get("tests") or []
        ]
    except (AttributeError, KeyError, TypeError) as error:
        raise ValueError(
            "the document must list models, each with named columns"
        ) from error
    return list(dict.fromkeys(tests))


def check_stored_models(lake: Lake, config_text: str) -> DataFrame:
    """Run the configured tests against the stored tables, then write and return the report.

    A test's ``outcome`` is ``pass``, ``fail``, or ``error`` for an unknown table, column or test
    kind. Failures and errors do not stop other tests, and the tested tables are not modified.
    """
    tests = parse_declared_tests(config_text)
    model_names = {model for model, _, _ in tests}
    stored_tables = (table for layer in LAYERS for table in lake.tables(layer))
    models = {
        str(table): lake.read(table)
        for table in stored_tables
        if str(table) in model_names
    }
    tests_df = create_literal_df(
        lake.spark, [(i, *test) for i, test in enumerate(tests)], COLUMN_TESTS
    )
    report = run_declared_tests(tests_df, models).select(
        F.col("table_name").alias("model"),
        "column_name",
        "test_kind",
        "tested_rows",
        "violations",
        "outcome",
    )
    return lake.replace(MODEL_TEST_REPORT, report)
