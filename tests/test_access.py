import pytest

from smeltery.access.documents import (
    RulesDocumentError,
    audit_under_document,
    read_rules_document,
)
from smeltery.access.rules import decide, rule_set, with_matching_rules
from smeltery.sources.inputs import read_input
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import rule, table

# Synthetic accounts and rules: "keeper" has full access, "reader" can read silver and gold.
RULES = [
    rule(1, "catalog", ["ALL"], user="keeper|reader"),
    rule(2, "schema", ["OWNERSHIP"], user="keeper"),
    rule(3, "table", ["SELECT", "DELETE"], user="keeper"),
    rule(4, "table", [], user=".*reader.*", schema="bronze.*"),
    rule(5, "table", ["SELECT"], user=".*reader.*"),
]


def test_first_matching_rule_of_each_type_takes_precedence(spark):
    expected = {
        ("reader", "gold", "kpis", "SELECT"): (1, 5, True),
        ("reader", "silver", "orders", "SELECT"): (1, 5, True),
        ("reader", "bronze", "orders", "SELECT"): (1, 4, False),
        ("reader", "gold", "kpis", "DELETE"): (1, 5, False),
        ("reader", "gold", "kpis", "select"): (1, 5, False),
        ("reader", "gold", None, "SELECT"): (1, None, False),
        ("reader123", "gold", "kpis", "SELECT"): (None, 5, False),
        ("keeper", "bronze", "orders", "SELECT"): (1, 3, True),
        ("keeper", None, None, "OWNERSHIP"): (1, 2, True),
        ("keeper", "bronze", "orders", None): (1, 3, False),
        ("keeper\n", "bronze", "orders", "SELECT"): (None, None, False),
        (None, "gold", "kpis", "SELECT"): (None, None, False),
    }
    request_cols = ("user_name", "schema_name", "table_name", "privilege")
    requests_df = table(
        spark,
        "access_requests",
        [dict(zip(request_cols, values)) for values in expected],
    )
    decisions_df = decide(requests_df, table(spark, "access_rules", RULES)).select(
        *request_cols, "catalog_rule_id", "object_rule_id", "allowed"
    )
    assert {row[:4]: row[4:] for row in collect_sorted_rows(decisions_df)} == expected


@pytest.mark.parametrize("apply", [decide, with_matching_rules])
def test_multi_pass_rule_evaluation_matches_single_pass(spark, awkward_dir, apply):
    requests_df = read_input(spark, awkward_dir, "access_requests").distinct()
    rules_df = rule_set(read_input(spark, awkward_dir, "access_rules"))
    single_pass_df = apply(requests_df, rules_df)
    multi_pass_df = apply(requests_df, rules_df, per_pass=6)
    assert rules_df.count() > 12
    assert (
        multi_pass_df.orderBy("request_id").collect()
        == single_pass_df.orderBy("request_id").collect()
    )


def test_audits_requests_against_handwritten_rules_document(spark, tmp_path):
    (tmp_path / "rules.json").write_text("""{
        "schemas": [{"schema": "gold"}, {"user": "ada", "owner": true}],
        "catalogs": [{"user": "bob", "allow": "none"}, {"allow": "all"}]}""")
    cases = [
        ("ada", "silver", None),
        ("ada", "gold", None),
        ("ada", "", "t"),
        ("bob", "", "t"),
    ]
    columns = ("request_id", "user_name", "schema_name", "table_name", "privilege")
    requests = [
        dict(zip(columns, (n, *request, "OWNERSHIP")))
        for n, request in enumerate(cases)
    ]
    requests_df = table(spark, "access_requests", requests)
    audit_df = audit_under_document(requests_df, f"{tmp_path}/rules.json")
    assert collect_sorted_rows(audit_df.drop("user_name", "privilege")) == [
        (0, 2, 2, "allowed"),
        (1, 2, 1, "object_denied"),
        (2, 2, None, "object_denied"),
        (3, 1, None, "catalog_denied"),
    ]


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        ('{"tables": [', "not valid JSON"),
        ("[]", "must be an object"),
        ('{"tables": {}}', "must be an array"),
        (
            '{"tables": [{}, {"user": "a)|(b"}]}',
            "rule 2 of tables has the invalid pattern",
        ),
        ('{"catalogs": [{"usr": "ada", "allow": "all"}]}', "no keys but"),
        ('{"schemas": [{"owner": "yes"}]}', "cannot have 'yes'"),
    ],
)
def test_rejects_invalid_rules_document(spark, tmp_path, document, complaint):
    (tmp_path / "rules.json").write_text(document)
    with pytest.raises(RulesDocumentError, match=complaint):
        read_rules_document(spark, f"{tmp_path}/rules.json")
