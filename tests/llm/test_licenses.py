"""Tests for license scanning and SPDX expression parsing. All notices are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import queries
from signalyard.llm.license_expressions import RISK_BY_FAMILY, evaluate_risk, to_postfix
from signalyard.llm.licenses import scan_licenses
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, number_lines, collect_rows, write_table

# (text, expected license expression, expected risk)
CASES = [
    (None, None, 0.0),
    ("", None, 0.0),
    ("permit license; mit licensed; émit license", None, 0.0),
    ("Die MIT\n-- License, the mit_license", "mit", 0.2),
    (
        "Apache License, Version 2.0 or the GNU General Public License",
        "apache or gpl",
        0.2,
    ),
    ("MIT License. General Public License", "gpl and mit", 0.7),
    ("GNU Lesser General Public License", "lgpl", 0.5),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc", 0.9),
    ("é /* SPDX-License-Identifier: GPL-2.0+ OR MIT */ x", "gpl-2.0+ or mit", 0.2),
    (
        "<!-- SPDX-License-Identifier: GPL-2.0 WITH Font-1 -->",
        "gpl-2.0 with font-1",
        0.5,
    ),
    ("SPDX-License-Identifier: MIT OR\nISC", "unknown", 1.0),
    (
        "SPDX-License-Identifier: ISC SPDX-License-Identifier: Own-1",
        "isc and own-1",
        1.0,
    ),
    ("SPDX-License-Identifier: 0BSD OR ISC\nBSD license", "(0bsd or isc) and bsd", 0.2),
    (generate_text(20_000, 1) + " mit license", "mit", 0.2),
]

ATOMS = st.sampled_from(sorted(RISK_BY_FAMILY.items()))


def alternatives(operands):
    """Build a strategy of ``(expression, risk)`` pairs for ORs of unparenthesized AND clauses."""

    def combine(terms, operator, risk_fn):
        return f" {operator} ".join(text for text, _ in terms), risk_fn(
            risk for _, risk in terms
        )

    conjunctions = st.lists(operands, min_size=1, max_size=3).map(
        lambda terms: combine(terms, "AND", max)
    )
    disjunctions = st.lists(conjunctions, min_size=1, max_size=3).map(
        lambda terms: combine(terms, "or", min)
    )
    return disjunctions.map(lambda disjunction: (f"({disjunction[0]})", disjunction[1]))


@settings(database=None, deadline=None)
@given(st.recursive(ATOMS, alternatives, max_leaves=30))
def test_and_binds_tighter_than_or(expression):
    text, risk = expression
    assert evaluate_risk(to_postfix(text)) == risk


def test_with_binds_tightest_and_deep_nesting_is_supported():
    assert to_postfix("a OR b AND c WITH d") == "a b c d with and or".split()
    assert to_postfix("(" * 50_000 + "MIT" + ")" * 50_000) == ["mit"]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a b",
        "a or",
        "and a",
        "(a",
        "a)",
        "a) or (b",
        "()",
        "(a) with b",
        "a with b with c",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        to_postfix(text)


def test_scan_returns_expressions_and_risks(spark):
    result = scan_licenses(documents(spark, enumerate(text for text, *_ in CASES)))
    actual = collect_rows(result.select("doc_id", "expression", "risk", "allowed"))
    assert actual == [
        (n, expr, risk, risk <= 0.5) for n, (_, expr, risk) in enumerate(CASES)
    ]


def test_base_notices_match_sql(spark, tables, tmp_path):
    edge_case_dir = write_table(
        tmp_path,
        "documents",
        number_lines([text for text, *_ in CASES]),
        DOCUMENTS_SCHEMA,
    )
    for data_dir in (tables, edge_case_dir):
        result = queries.license_scan(spark, data_dir)
        assert_matches_sql(
            result[result.columns[:6]], data_dir, queries.BASE_NOTICE_PLACES_SQL
        )
    assert result.where("doc_id = 7").first()["labels"] == "gpl,lgpl"


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a a a")] * 2), "risk", "findings", "allowed"
    )
    result = scan_licenses(docs, {"A a": "mit"})
    assert_conflicting_columns_preserved(result)
    assert (
        collect_rows(result.select("doc_id", "findings.word", "risk"))
        == [(None, (0, 1), 0.2)] * 2
    )
    assert scan_licenses(documents(spark, [])).collect() == []
