"""Access review reports.

Request logs are highly repetitive, so the summaries pre-aggregate by user, object and privilege,
then evaluate the rules once per combination.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.access.rules import (
    NAME_COLUMNS,
    CATALOG_ACCESS_PRIVILEGE,
    decide,
    object_kind,
    with_matching_rules,
)
from smeltery.session import materialize
from smeltery.tables.plain import DATA_LAYERS

TABLE_PRIVILEGES = ("DELETE", "INSERT", "OWNERSHIP", "SELECT", "UPDATE")
ENGINEER_PRIVILEGES = ("SELECT", "INSERT", "DELETE", "UPDATE")


def audit_access(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each request's access decision and deciding rule IDs. Duplicate rows are dropped."""
    return decide(requests.drop("requested_at").distinct(), rules).select(
        "request_id",
        "user_name",
        "privilege",
        "catalog_rule_id",
        "object_rule_id",
        "allowed",
    )


def summarize_rule_usage(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matches and decisions per rule and label it ``active``, ``shadowed`` or ``unused``."""
    matches = with_matching_rules(_count_distinct_requests(requests), rules).select(
        "*", F.inline_outer("rules")
    )
    kind = F.col("kind")
    is_deciding_rule = (
        F.col("rule_id") == _first_rule_of_kind(F.col("rules"), kind)["rule_id"]
    )
    usage = (
        matches.where((kind == "catalog") | (kind == object_kind()))
        .withColumn("decides", is_deciding_rule)
        .groupBy("rule_id")
        .agg(
            F.sum("requests").alias("matched"),
            F.sum(F.when(F.col("decides"), F.col("requests"))).alias("decided"),
            F.max(F.when(F.col("decides"), F.col("last_requested_at"))).alias(
                "last_decided_at"
            ),
        )
    )
    usage_status = (
        F.when(F.isnull("matched"), "unused")
        .when(F.isnull("decided"), "shadowed")
        .otherwise("active")
    )
    return rules.join(usage, "rule_id", "left").select(
        "rule_id",
        "kind",
        F.zeroifnull("matched").alias("matched_requests"),
        F.zeroifnull("decided").alias("decided_requests"),
        "last_decided_at",
        usage_status.alias("verdict"),
    )


def analyze_change_impact(
    requests: DataFrame, current_rules: DataFrame, proposed_rules: DataFrame
) -> DataFrame:
    """Count past decisions the proposed rules would change, by user, schema and privilege."""
    current_decisions = decide(
        _count_distinct_requests(requests), current_rules
    ).select(
        *NAME_COLUMNS, "privilege", "requests", F.col("allowed").alias("allowed_now")
    )
    allowed_before = F.col("allowed_now")
    allowed_after = F.col("allowed")
    return (
        decide(current_decisions, proposed_rules)
        .groupBy("user_name", "schema_name", "privilege")
        .agg(
            F.sum("requests").alias("requests"),
            _count_requests_where(~allowed_before & allowed_after).alias("gained"),
            _count_requests_where(allowed_before & ~allowed_after).alias("lost"),
        )
        .where(F.col("gained") + F.col("lost") > 0)
    )


def find_role_mismatches(
    requests: DataFrame, rules: DataFrame, roles: DataFrame
) -> DataFrame:
    """Count requests whose decision conflicts with the account's roles, by account and layer.

    Admins should have full access, engineers read/write access, and analysts read access to gold.
    """
    account_roles = roles.groupBy("user_name").agg(
        *(
            F.bool_or(F.col("role_name") == r).alias(r)
            for r in ("admin", "engineer", "analyst")
        )
    )
    privilege = F.col("privilege")
    allowed_by_role = (
        F.col("admin")
        | (F.col("engineer") & privilege.isin(*ENGINEER_PRIVILEGES))
        | (
            F.col("analyst")
            & (privilege == "SELECT")
            & (F.col("schema_name") == "gold")
        )
    )
    should_allow = F.coalesce(allowed_by_role, F.lit(False))
    is_allowed = F.col("allowed")
    return (
        decide(
            _count_distinct_requests(
                requests.where(F.col("schema_name").isin(*DATA_LAYERS))
            ),
            rules,
        )
        .groupBy("user_name", "schema_name", "privilege", "allowed")
        .agg(F.sum("requests").alias("requests"))
        .join(account_roles, "user_name")
        .groupBy("user_name", "schema_name")
        .agg(
            F.sum("requests").alias("requests"),
            _count_requests_where(is_allowed & ~should_allow).alias("over_granted"),
            _count_requests_where(should_allow & ~is_allowed).alias("under_granted"),
        )
        .where(F.col("over_granted") + F.col("under_granted") > 0)
    )


def effective_privileges(
    accounts: DataFrame, tables: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the effective privileges of each (account, table) pair that has at least one.

    To avoid a cross join, accounts and tables are each grouped into equivalence classes by their
    matching rules. Classes are joined on a shared rule that grants privileges. Each class pair is
    evaluated once and expanded to its members only if a privilege is granted.
    """
    accounts = _match_rules_by_name(accounts, rules, ["user_name"], "account")
    tables = _match_rules_by_name(tables, rules, NAME_COLUMNS[1:], "table")

    def explode_granting_rules(members: DataFrame, entity_type: str) -> DataFrame:
        classes = members.select(
            f"{entity_type}_class", F.col("rules").alias(f"{entity_type}_rules")
        ).distinct()
        granting_rules = F.filter(
            f"{entity_type}_rules",
            lambda r: (r.kind == "table") & (F.size(r.rights) > 0),
        )
        return classes.withColumn("rule_id", F.explode(granting_rules["rule_id"]))

    shared_rules = F.array_intersect("account_rules", "table_rules")
    catalog_rule, table_rule = (
        _first_rule_of_kind(shared_rules, F.lit(k)) for k in ("catalog", "table")
    )
    privileges = F.array_intersect(F.lit(list(TABLE_PRIVILEGES)), table_rule["rights"])
    class_grants = (
        explode_granting_rules(accounts, "account")
        .join(explode_granting_rules(tables, "table"), "rule_id")
        .where(table_rule["rule_id"] == F.col("rule_id"))
        .where(
            F.array_contains(catalog_rule["rights"], CATALOG_ACCESS_PRIVILEGE)
            & (F.size(privileges) > 0)
        )
        .select(
            "account_class",
            "table_class",
            F.array_join(privileges, ",").alias("granted"),
        )
    )
    account_grants = accounts.drop("rules").join(class_grants, "account_class")
    return (
        tables.drop("rules")
        .join(account_grants, "table_class")
        .select(*NAME_COLUMNS, "granted")
    )


def _match_rules_by_name(
    df: DataFrame, rules: DataFrame, name_columns: Sequence[str], entity_type: str
) -> DataFrame:
    """Return the distinct non-null names with their matching rules and equivalence class key."""
    members = with_matching_rules(
        df.select(*name_columns).dropna().distinct(), rules, name_columns
    )
    return materialize(
        members.withColumn(f"{entity_type}_class", F.col("rules.rule_id")),
        f"{entity_type}s",
    )


def _count_distinct_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate rows and count ``requests`` by user, object and privilege."""
    return (
        requests.distinct()
        .groupBy(*NAME_COLUMNS, "privilege")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def _first_rule_of_kind(rules: Column, kind: Column) -> Column:
    return F.get(F.filter(rules, lambda rule: rule.kind == kind), 0)


def _count_requests_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("requests")).otherwise(0))
