"""Evaluate ordered access rules against a DataFrame of requests.

A rule matches if each of its patterns matches the full name. A null pattern matches anything, and
a null name is treated as an empty string. For each rule kind, the first match applies. A request
needs catalog access from a catalog rule and the requested privilege from a table rule, or from a
schema rule if it has no table name. Unmatched requests are denied by default.

Rules are translated to column expressions, so each pattern is compiled once per task and requests
need no join or shuffle. Rule sets too large for one expression are applied in batches.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from smeltery.functions.text import is_full_match
from smeltery.session import materialize

CURRENT = "current"
PROPOSED = "proposed"
CATALOG_ACCESS_PRIVILEGE = "ALL"

PATTERN_COLUMNS = {
    "user_name": "user_pattern",
    "catalog_name": "catalog_pattern",
    "schema_name": "schema_pattern",
    "table_name": "table_pattern",
}
NAME_COLUMNS = tuple(PATTERN_COLUMNS)
RULES_PER_PASS = 200

_RULE_SCHEMA = "struct<rule_id: bigint, kind: string, rights: array<string>>"


def rule_set(rules: DataFrame, name: str = CURRENT) -> DataFrame:
    return rules.where(F.col("rule_set") == name)


def object_kind() -> Column:
    """Return the rule kind that a request requires in addition to a catalog rule."""
    return F.when(F.isnull("table_name"), "schema").otherwise("table")


def decide(
    requests: DataFrame, rules: DataFrame, per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add ``catalog_rule_id``, ``object_rule_id``, ``catalog_is_open`` and ``allowed``."""
    rule_columns = {kind: f"_{kind}_rule" for kind in ("catalog", "schema", "table")}

    def apply_batch(rows: DataFrame, batch: Sequence[Row]) -> DataFrame:
        def find_first_match(kind: str) -> Column:
            candidates = (
                F.when(_matches(r, NAME_COLUMNS), _rule_to_struct(r))
                for r in batch
                if r.kind == kind
            )
            return F.coalesce(rule_columns[kind], *candidates)

        return rows.withColumns(
            {column: find_first_match(kind) for kind, column in rule_columns.items()}
        )

    initial_df = requests.withColumns(
        dict.fromkeys(rule_columns.values(), F.lit(None).cast(_RULE_SCHEMA))
    )
    object_rule = F.nvl2("table_name", "_table_rule", "_schema_rule")
    evaluated_df = _apply_rules_in_batches(
        initial_df, rules, per_pass, apply_batch
    ).withColumn("_object_rule", object_rule)
    has_catalog_access = F.array_contains(
        "_catalog_rule.rights", CATALOG_ACCESS_PRIVILEGE
    )
    is_allowed = has_catalog_access & F.array_contains(
        "_object_rule.rights", F.col("privilege")
    )
    return evaluated_df.select(
        *requests.columns,
        F.col("_catalog_rule.rule_id").alias("catalog_rule_id"),
        F.col("_object_rule.rule_id").alias("object_rule_id"),
        F.coalesce(has_catalog_access, F.lit(False)).alias("catalog_is_open"),
        F.coalesce(is_allowed, F.lit(False)).alias("allowed"),
    )


def with_matching_rules(
    rows: DataFrame,
    rules: DataFrame,
    names: Sequence[str] = NAME_COLUMNS,
    per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add ``rules``, an ordered array of all rules that match the given name columns."""
    empty_array = F.array().cast(f"array<{_RULE_SCHEMA}>")

    def apply_batch(rows: DataFrame, batch: Sequence[Row]) -> DataFrame:
        matches = (
            F.when(_matches(r, names), F.array(_rule_to_struct(r))).otherwise(
                empty_array
            )
            for r in batch
        )
        return rows.withColumn("rules", F.concat("rules", *matches))

    return _apply_rules_in_batches(
        rows.withColumn("rules", empty_array), rules, per_pass, apply_batch
    )


def _apply_rules_in_batches(
    rows: DataFrame,
    rules: DataFrame,
    per_pass: int,
    apply_batch: Callable[[DataFrame, Sequence[Row]], DataFrame],
) -> DataFrame:
    """Apply all rules in order, one batch at a time, to bound driver memory and query plan size."""
    batch = rules.orderBy("rule_id").take(per_pass + 1)
    while len(batch) > per_pass:
        rows = materialize(apply_batch(rows, batch[:-1]), "rule-pass")
        rules = rules.where(F.col("rule_id") >= batch[-1].rule_id)
        batch = rules.orderBy("rule_id").take(per_pass + 1)
    return apply_batch(rows, batch) if batch else rows


def _matches(rule: Row, names: Sequence[str]) -> Column:
    conditions = (
        is_full_match(F.coalesce(name, F.lit("")), rule[PATTERN_COLUMNS[name]])
        for name in names
        if rule[PATTERN_COLUMNS[name]] is not None
    )
    return reduce(operator.and_, conditions, F.lit(True))


def _rule_to_struct(rule: Row) -> Column:
    return F.struct(F.lit(rule.rule_id), F.lit(rule.kind), F.lit(rule.rights)).cast(
        _RULE_SCHEMA
    )
