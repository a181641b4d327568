"""Tests for license scanning. Copyright holders and surrounding text are fictional."""

import textwrap

from smeltery.llm.license_rules import LICENSE_RULES, LicenseRule
from smeltery.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_doc_id, documents

BSD_3 = LICENSE_RULES[0].notice


def get_detected_licenses(spark, texts, **options) -> list[list[str]]:
    results = index_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts)), **options), "licenses"
    )
    return [results[doc_id][0] for doc_id in range(len(texts))]


def test_detects_every_notice_in_prose_and_wrapped_comments(spark):
    def format_comment(notice: str) -> str:
        return textwrap.indent(textwrap.fill(notice, 50, break_on_hyphens=False), " * ")

    expected = [[rule.license] for rule in LICENSE_RULES]
    embedded = [f"Some words. {rule.notice}\nMore words." for rule in LICENSE_RULES]
    wrapped = [
        f"/* Copyright 2026 Someone\n{format_comment(rule.notice)}\n */"
        for rule in LICENSE_RULES
    ]
    assert get_detected_licenses(spark, embedded + wrapped) == expected * 2


def test_handles_wording_variants_clause_order_and_non_grant_mentions(spark):
    clauses = BSD_3.replace(": ", ". ").split(". ")
    cases = {
        "RELEASED  UNDER THE MIT LICENCE!": ["MIT"],
        "a | b\nThis work is licensed under the GNU General Public License v3": [
            "GPL-3.0-only"
        ],
        "All rights reserved. Licensed under CC BY-NC 4.0. All rights reserved.": [
            "All-Rights-Reserved",
            "CC-BY-NC-4.0",
        ],
        BSD_3.replace("the copyright holder", "Example Works"): ["BSD-3-Clause"],
        ".\n 1. ".join(clauses): ["BSD-3-Clause"],
        ". ".join(clauses[:3]): ["BSD-2-Clause"],
        ". ".join(reversed(clauses)): [],
        ". One. Two. Three. ".join(clauses): [],
        "It is not released under the MIT License.": [],
        "We met under a tree. MIT. The MIT License is short.": [],
    }
    assert get_detected_licenses(spark, list(cases)) == list(cases.values())


def test_selects_strictest_license_and_prefers_grant_over_all_rights_reserved(spark):
    texts = [
        "Licensed under MIT. Licensed under GPLv3. Licensed under GPLv2. Licensed under CC0.",
        f"All rights reserved. {BSD_3}",
        "All rights reserved.",
        "Nothing here.",
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert index_by_doc_id(result_df, "license", "license_category") == {
        0: ("GPL-3.0-only", "copyleft"),
        1: ("BSD-3-Clause", "permissive"),
        2: ("All-Rights-Reserved", "reserved"),
        3: (None, None),
    }


def test_earlier_rule_takes_precedence_on_overlapping_matches(spark):
    short = LicenseRule("Short", "permissive", "Take it.")
    long = LicenseRule("Long", "copyleft", "Take it. Share it.")
    assert get_detected_licenses(
        spark, ["Take it. Share it."], rules=[long, short]
    ) == [["Long"]]
    assert get_detected_licenses(
        spark, ["Take it. Share it."], rules=[short, long]
    ) == [["Short"]]


def test_handles_edge_cases_long_texts_and_column_name_collisions(spark):
    long_text = (
        "Words under words. " * 20_000
        + "line\n" * 20_000
        + "Released under the MIT License."
    )
    assert get_detected_licenses(spark, [*EDGE_CASE_TEXTS, long_text]) == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [["MIT"]]
    schema = "doc_id bigint, text string, license int"
    result_df = scan_licenses(
        documents(spark, [(None, "Licensed under ISC", 1)] * 2, schema)
    )
    assert [row.license for row in result_df.collect()] == ["ISC", "ISC"]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = scan_licenses(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert not [
        keyword for keyword in ("Python", "Arrow", "Exchange") if keyword in plan
    ]
