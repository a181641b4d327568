"""Read and write access rules in the JSON format that operators maintain.

    {"catalogs": [{"user": "ada|bob", "catalog": "shop", "allow": "all"}],
     "schemas": [{"user": "ada", "owner": true}],
     "tables": [{"schema": "silver|gold", "privileges": ["SELECT"]}]}

``user``, ``catalog``, ``schema`` and ``table`` are regexes that must match the full name. An
omitted pattern matches anything. Within each array, the first matching rule applies.
"""

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.access.rules import CATALOG_ACCESS_PRIVILEGE, decide
from smeltery.files import HadoopFileSystem
from smeltery.schemas import ACCESS_RULES
from smeltery.session import create_literal_df

OWNERSHIP = "OWNERSHIP"

_PATTERNS = ("user", "catalog", "schema", "table")
# The JSON key that holds the grant for each rule kind.
_GRANT_KEYS = {"catalog": "allow", "schema": "owner", "table": "privileges"}


class RulesDocumentError(ValueError):
    """Raised when a rules document is invalid."""


def write_rules_document(rules: DataFrame, path: str) -> None:
    """Write a single rule set to a new JSON file, preserving rule order."""
    document = {f"{kind}s": [] for kind in _GRANT_KEYS}
    for rule in (
        rules.where(F.col("kind").isin(*_GRANT_KEYS))
        .orderBy("rule_id")
        .toLocalIterator()
    ):
        grants = {
            "catalog": "all" if CATALOG_ACCESS_PRIVILEGE in rule.rights else "none",
            "schema": OWNERSHIP in rule.rights,
            "table": [privilege for privilege in rule.rights if privilege is not None],
        }
        entry = {key: rule[f"{key}_pattern"] for key in _PATTERNS}
        entry[_GRANT_KEYS[rule.kind]] = grants[rule.kind]
        document[f"{rule.kind}s"].append(
            {key: v for key, v in entry.items() if v is not None}
        )
    fs = HadoopFileSystem(rules.sparkSession, path)
    if fs.exists(path):
        raise FileExistsError(f"{path} exists already")
    fs.write_text(path, json.dumps(document, indent=2, ensure_ascii=False))


def read_rules_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a rules document, adding each rule's 1-based position in its array as ``rule_no``.

    Invalid JSON, invalid patterns and unknown keys are rejected, because ignoring a misspelled or
    unsupported condition would grant more access than intended.
    """
    try:
        document = json.loads(HadoopFileSystem(spark, path).read_text(path))
    except ValueError as error:
        raise RulesDocumentError(f"{path} is not valid JSON: {error}") from error
    _validate_keys(document, [f"{kind}s" for kind in _GRANT_KEYS], path)

    rows = []
    for kind, grant_key in _GRANT_KEYS.items():
        if not isinstance(entries := document.get(f"{kind}s", []), list):
            raise RulesDocumentError(f"{kind}s must be an array")
        for rule_no, entry in enumerate(entries, 1):
            context = f"rule {rule_no} of {kind}s"
            _validate_keys(entry, [*_PATTERNS, grant_key], context)
            patterns = [
                _validate_pattern(spark, entry.get(key), context) for key in _PATTERNS
            ]
            privileges = _parse_privileges(kind, entry.get(grant_key), context)
            rows.append((len(rows), path, kind, *patterns, privileges, rule_no))
    return create_literal_df(spark, rows, f"{ACCESS_RULES.toDDL()}, rule_no int")


def audit_under_document(requests: DataFrame, path: str) -> DataFrame:
    """Return each request's ``outcome`` and the positions of its deciding rules in the document.

    The outcome is ``allowed``, ``catalog_denied`` or ``object_denied``. Duplicate rows are dropped.
    """
    rules = read_rules_document(requests.sparkSession, path)
    # Rule IDs are sequential across arrays, so rule_no is rule_id minus a constant offset per kind.
    offsets = dict(
        rules.select("kind", F.col("rule_id") - F.col("rule_no")).distinct().collect()
    )
    catalog_offset, schema_offset, table_offset = (
        F.lit(offsets.get(kind, 0)) for kind in _GRANT_KEYS
    )
    object_rule_no = F.col("object_rule_id") - F.nvl2(
        "table_name", table_offset, schema_offset
    )
    outcome = (
        F.when(F.col("allowed"), "allowed")
        .when(F.col("catalog_is_open"), "object_denied")
        .otherwise("catalog_denied")
    )
    return decide(requests.drop("requested_at").distinct(), rules).select(
        "request_id",
        "user_name",
        "privilege",
        (F.col("catalog_rule_id") - catalog_offset)
        .cast("int")
        .alias("catalog_rule_no"),
        object_rule_no.cast("int").alias("object_rule_no"),
        outcome.alias("outcome"),
    )


def _validate_keys(entry: object, allowed_keys: list[str], context: str) -> None:
    if not isinstance(entry, dict) or not set(entry) <= set(allowed_keys):
        raise RulesDocumentError(
            f"{context} must be an object with no keys but {', '.join(allowed_keys)}"
        )


def _validate_pattern(spark: SparkSession, pattern: object, context: str) -> str | None:
    """Validate a pattern by compiling it in the JVM, since rules use Java regex syntax."""
    if pattern is None:
        return None
    if not isinstance(pattern, str):
        raise RulesDocumentError(f"{context} has a pattern that is not text")
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except (IllegalArgumentException, Py4JJavaError) as error:
        raise RulesDocumentError(
            f"{context} has the invalid pattern {pattern!r}"
        ) from error
    return pattern


def _parse_privileges(kind: str, grant: object, context: str) -> list[str]:
    if grant is None:
        return []
    if kind == "catalog" and grant in ("all", "none"):
        return [CATALOG_ACCESS_PRIVILEGE] if grant == "all" else []
    if kind == "schema" and isinstance(grant, bool):
        return [OWNERSHIP] if grant else []
    if (
        kind == "table"
        and isinstance(grant, list)
        and all(isinstance(p, str) for p in grant)
    ):
        return grant
    raise RulesDocumentError(f"{context} cannot have {grant!r} as {_GRANT_KEYS[kind]}")
