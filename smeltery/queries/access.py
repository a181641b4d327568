"""Queries that evaluate access rules against logged requests and account roles."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.access import reviews
from smeltery.access.documents import audit_under_document, write_rules_document
from smeltery.access.rules import CURRENT, PROPOSED, rule_set
from smeltery.queries import sql_parts as sql
from smeltery.sources.inputs import read_input
from smeltery.tables.declared import ACCESS_OUTCOMES
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table


def _read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "access_requests")


def _rules(
    spark: SparkSession, input_dir: str, rule_set_name: str = CURRENT
) -> DataFrame:
    return rule_set(read_input(spark, input_dir, "access_rules"), rule_set_name)


def access_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write each request's access decision and the rules that determined it."""
    decisions = reviews.audit_access(
        _read_requests(spark, input_dir), _rules(spark, input_dir)
    )
    return Lake.scratch(spark).replace(Table("audit", "access_decisions"), decisions)


ACCESS_AUDIT_SQL = f"""
    SELECT request_id, user_name, privilege, catalog_rule_id, object_rule_id, allowed
    FROM {sql.decisions()}"""


def access_audit_from_document(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the current rules to JSON, audit requests against that file and write the outcomes."""
    lake = Lake.scratch(spark)
    rules_path = lake.location("audit", "rules.json")
    write_rules_document(_rules(spark, input_dir), rules_path)
    outcomes = audit_under_document(_read_requests(spark, input_dir), rules_path)
    return lake.replace(ACCESS_OUTCOMES, outcomes)


ACCESS_AUDIT_FROM_DOCUMENT_SQL = f"""
    WITH rules AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY kind ORDER BY rule_id) AS INTEGER) AS place
        FROM access_rules WHERE rule_set = 'current')
    SELECT request_id, user_name, privilege, c.place AS catalog_rule_no, o.place AS object_rule_no,
        CASE WHEN list_contains(c.rights, 'ALL') IS NOT TRUE THEN 'catalog_denied'
            WHEN allowed AND (table_name IS NOT NULL OR privilege = 'OWNERSHIP') THEN 'allowed'
            ELSE 'object_denied' END AS outcome
    FROM {sql.decisions()}
    LEFT JOIN rules c ON c.rule_id = catalog_rule_id
    LEFT JOIN rules o ON o.rule_id = object_rule_id"""


def access_rule_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each rule as active, shadowed by earlier rules, or unused."""
    return reviews.summarize_rule_usage(
        _read_requests(spark, input_dir), _rules(spark, input_dir)
    )


ACCESS_RULE_USAGE_SQL = f"""
    WITH rules AS (FROM access_rules WHERE rule_set = 'current'),
    matches AS (
        SELECT r.rule_id, q.requested_at,
            r.rule_id = min(r.rule_id) OVER (PARTITION BY q.request_id, r.kind) AS decides
        FROM {sql.REQUESTS} q JOIN rules r ON {sql.RULE_APPLIES})
    SELECT rule_id, kind, count(decides) AS matched_requests,
        count(*) FILTER (decides) AS decided_requests,
        max(requested_at) FILTER (decides) AS last_decided_at,
        CASE WHEN matched_requests = 0 THEN 'unused' WHEN decided_requests = 0 THEN 'shadowed'
            ELSE 'active' END AS verdict
    FROM rules LEFT JOIN matches USING (rule_id) GROUP BY rule_id, kind"""


def access_rule_change_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay past requests against the proposed rules and report who would gain or lose access."""
    current = _rules(spark, input_dir)
    proposed = _rules(spark, input_dir, PROPOSED)
    return reviews.analyze_change_impact(
        _read_requests(spark, input_dir), current, proposed
    )


ACCESS_RULE_CHANGE_IMPACT_SQL = f"""
    SELECT old.user_name, old.schema_name, old.privilege, count(*) AS requests,
        count(*) FILTER (new.allowed AND NOT old.allowed) AS gained,
        count(*) FILTER (old.allowed AND NOT new.allowed) AS lost
    FROM {sql.decisions()} old JOIN {sql.decisions("proposed")} new USING (request_id)
    GROUP BY 1, 2, 3 HAVING gained + lost > 0"""


def role_rule_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose access decisions differ from their roles' intended privileges."""
    roles = read_input(spark, input_dir, "account_roles")
    return reviews.find_role_mismatches(
        _read_requests(spark, input_dir), _rules(spark, input_dir), roles
    )


ROLE_RULE_MISMATCHES_SQL = f"""
    SELECT user_name, schema_name, count(*) AS requests,
        count(*) FILTER (allowed AND NOT intended) AS over_granted,
        count(*) FILTER (intended AND NOT allowed) AS under_granted
    FROM (
        SELECT request_id, user_name, schema_name, allowed,
            coalesce(bool_or(role_name = 'admin'
                OR role_name = 'engineer' AND privilege IN ('SELECT', 'INSERT', 'DELETE', 'UPDATE')
                OR role_name = 'analyst' AND privilege = 'SELECT' AND schema_name = 'gold'), false)
                AS intended
        FROM {sql.decisions()} JOIN account_roles USING (user_name)
        WHERE schema_name IN ('bronze', 'silver', 'gold') GROUP BY ALL)
    GROUP BY 1, 2 HAVING over_granted + under_granted > 0"""


def effective_privileges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's effective privileges on every table referenced by a request."""
    accounts = read_input(spark, input_dir, "account_roles")
    tables = _read_requests(spark, input_dir)
    return reviews.effective_privileges(accounts, tables, _rules(spark, input_dir))


EFFECTIVE_PRIVILEGES_SQL = """
    WITH rules AS (FROM access_rules WHERE rule_set = 'current'),
    accounts AS (
        SELECT user_name, rule_id FROM (SELECT DISTINCT user_name FROM account_roles)
        JOIN rules ON coalesce(regexp_full_match(user_name, user_pattern), true)),
    objects AS (
        SELECT catalog_name, schema_name, table_name, rule_id, kind, rights
        FROM (SELECT DISTINCT catalog_name, schema_name, table_name FROM access_requests
            WHERE catalog_name || schema_name || table_name IS NOT NULL)
        JOIN rules ON coalesce(regexp_full_match(catalog_name, catalog_pattern), true)
            AND coalesce(regexp_full_match(schema_name, schema_pattern), true)
            AND coalesce(regexp_full_match(table_name, table_pattern), true))
    SELECT user_name, catalog_name, schema_name, table_name,
        array_to_string(list_sort(list_intersect(
            arg_min(rights, rule_id) FILTER (kind = 'table'),
            ['DELETE', 'INSERT', 'OWNERSHIP', 'SELECT', 'UPDATE'])), ',') AS granted
    FROM accounts JOIN objects USING (rule_id) GROUP BY 1, 2, 3, 4
    HAVING list_contains(arg_min(rights, rule_id) FILTER (kind = 'catalog'), 'ALL')
        AND granted <> ''"""
