"""Helpers for comparing Spark and DuckDB results on the same inputs."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.schemas import INPUTS, INT, SHEET_COLUMNS, STRING, TIMESTAMP, columns
from tests.support.workbooks import read_workbook

_WORKBOOK_ROW = columns(
    columns(file_path=STRING, sheet_row=INT), SHEET_COLUMNS, uploaded_at=TIMESTAMP
)
_WORKBOOK_OUTCOME = columns(file_path=STRING, outcome=STRING)


def connect(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per input and tables of workbook rows and outcomes."""
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for name in INPUTS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)

    rows, outcomes = [], []
    for upload in pq.read_table(f"{input_dir}/workbook_files.parquet").to_pylist():
        outcome, sheet_rows = read_workbook(upload["file_bytes"])
        outcomes.append({**upload, "outcome": outcome})
        rows += [{**upload, **row} for row in sheet_rows]
    for name, records, schema in [
        ("workbook_rows", rows, _WORKBOOK_ROW),
        ("workbook_outcomes", outcomes, _WORKBOOK_OUTCOME),
    ]:
        connection.from_arrow(
            pa.Table.from_pylist(records, to_arrow_schema(schema))
        ).create(name)
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first. Timestamps are returned in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a small tolerance for doubles."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
