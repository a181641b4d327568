"""Data quality checks, violation reports, and a quality gate that fails the job on violations."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.combine import union_all


@dataclass(frozen=True)
class Check:
    """A named aggregate that counts violations over any set of rows, or per ``key`` if set."""

    name: str
    violations: Column
    key: str | None = None


class QualityGateError(Exception):
    """Raised when a table fails its quality gate.

    ``violations`` holds the count for every check, including those that passed.
    """

    def __init__(self, table_name: str, violations: Mapping[str, int]):
        summary = ", ".join(f"{name}={count}" for name, count in violations.items())
        super().__init__(f"quality gate failed for {table_name}: {summary}")
        self.violations = dict(violations)


def check_rows(name: str, is_invalid: Column) -> Check:
    """Build a check that counts rows where ``is_invalid`` is true."""
    return Check(name, F.count_if(is_invalid))


def check_not_null(name: str, column: str) -> Check:
    """Build a check that counts nulls. Empty strings pass."""
    return check_rows(name, F.isnull(column))


def check_positive(name: str, column: str) -> Check:
    """Build a check that counts zero or negative values. Nulls pass."""
    return check_rows(name, F.col(column) <= 0)


def check_positive_not_null(name: str, column: str) -> Check:
    """Build a check that counts null, zero or negative values."""
    return check_rows(name, F.isnull(column) | (F.col(column) <= 0))


def check_unique(name: str, key: str, *, skip_nulls: bool = False) -> Check:
    """Build a check that counts distinct duplicated keys, including null unless ``skip_nulls``."""
    return Check(name, (F.count(key if skip_nulls else "*") > 1).cast("bigint"), key)


def check_surplus_rows(name: str, key: str) -> Check:
    """Build a check that counts rows beyond the first per non-null key, plus all null-key rows."""
    return Check(name, F.count("*") - (F.count(key) > 0).cast("bigint"), key)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one ``(check_name, violations, passed)`` row per check, even for empty input."""
    report_df = count_violations(df, checks).drop("tested_rows")
    return report_df.withColumn("passed", F.col("violations") == 0)


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one ``(check_name, violations, tested_rows)`` row per check.

    The input is scanned once per distinct key column; checks without a key share the first scan.
    """
    first_key = next((check.key for check in checks if check.key), None)
    checks_by_key = defaultdict(list)
    for check in checks:
        checks_by_key[check.key or first_key].append(check)
    return union_all(
        _count_by_key(df, key, group) for key, group in checks_by_key.items()
    )


def _count_by_key(df: DataFrame, key: str | None, checks: Sequence[Check]) -> DataFrame:
    checks_by_column = {f"_check_{index}": check for index, check in enumerate(checks)}
    grouped = df.groupBy(key) if key else df.groupBy()
    counts_df = grouped.agg(
        F.count("*").alias("_rows"),
        *(check.violations.alias(column) for column, check in checks_by_column.items()),
    )
    totals = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.zeroifnull(F.sum(column)).alias("violations"),
            F.zeroifnull(F.sum("_rows")).alias("tested_rows"),
        )
        for column, check in checks_by_column.items()
    )
    return counts_df.agg(F.array(*totals).alias("report")).select(F.inline("report"))


def enforce_quality_gate(
    df: DataFrame, checks: Sequence[Check], table_name: str
) -> dict[str, int]:
    """Run the checks and return their violation counts. Raise ``QualityGateError`` if any fail."""
    violations = {
        row.check_name: row.violations for row in run_checks(df, checks).collect()
    }
    if any(violations.values()):
        raise QualityGateError(table_name, violations)
    return violations
