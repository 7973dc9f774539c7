"""Test the glob automaton against fnmatch, and URL classification. All URLs are synthetic."""

from fnmatch import fnmatchcase

from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import globs, queries
from signalyard.llm.globs import GlobAutomaton
from signalyard.llm.url_filter import SiteRule, WildcardRule, classify_urls
from signalyard.sources.local import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, number_lines, collect_rows, write_table

PAGES_SCHEMA = "page_id bigint, url string"
PATTERNS = st.lists(
    st.sampled_from([*"ab😀*?", "[ab]", "[b-z]", "[*]"]), max_size=7
).map("".join)

# (URL, expected site rule, expected verdict)
CASES = [
    ("https://A.Example.NET/en/x?q#f", "example.net/en/", "allow"),
    ("https://example.net/EN/", "net/", "block"),
    ("http://notexample.net/en/", "net/", "block"),
    ("http://net/", "net/", "block"),
    ("http://a.net", None, "allow"),
    ("http://a.net:80/", None, "allow"),
    ("http://a.io/b.net/?u=http://c.net/", None, "allow"),
    ("http://É.example.com/de/\n", "example.com/de/", "block"),
    ("http://casino.org/fr/", "org/fr/", "allow"),
    ("http://casino.org/en/", None, "block"),
    ("http://a.org/casino", None, "allow"),
    ("http://a.org/" + "x" * 50_000 + ".exe#top", None, "block"),
    ("http://a.org?sessionid=1", None, "block"),
    ("example.net/", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(PATTERNS, max_size=40), st.lists(st.text("abc*😀\n", max_size=9)))
def test_first_match_agrees_with_fnmatch(patterns, texts):
    expected = [
        next((i for i, p in enumerate(patterns) if fnmatchcase(t, p)), -1)
        for t in texts
    ]
    assert GlobAutomaton.compile(patterns).first_matches(texts).tolist() == expected


def test_matches_across_bitset_word_and_text_block_boundaries(monkeypatch):
    monkeypatch.setattr(globs, "_WORDS_PER_BLOCK", 1000)
    automaton = GlobAutomaton.compile([f"x{'a' * n}b*c" for n in range(150)])
    texts = [f"x{'a' * n}b--c" for n in range(151)]
    assert automaton.first_matches(texts).tolist() == [*range(150), -1]


def test_rules_match_sql_and_produce_expected_verdicts(spark, tables, tmp_path):
    edge_case_dir = write_table(
        tmp_path, "pages", number_lines([url for url, *_ in CASES]), PAGES_SCHEMA
    )
    for table_dir in (tables, edge_case_dir):
        result_df = queries.url_verdicts(spark, table_dir)
        assert_matches_sql(
            result_df[result_df.columns[:4]], table_dir, queries.DECIDING_SITE_RULES_SQL
        )
    assert [row[3:5] for row in collect_rows(result_df)] == [case[1:] for case in CASES]


def test_handles_rule_ties_literal_asterisks_and_edge_cases(spark):
    rows = [
        (None, "x://a.b/c"),
        (None, "x://a.b/c"),
        (1, "x://d/*"),
        (2, "x://d/e"),
        (3, None),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), "host", "verdict"
    )
    site_rules = [
        SiteRule("allow", "a.b"),
        SiteRule("block", "b", "/c"),
        SiteRule("block", "d", "/*"),
    ]
    classified_df = classify_urls(
        pages_df, site_rules, [WildcardRule("allow", path="/?")], default="block"
    )
    assert_conflicting_columns_preserved(classified_df)
    assert collect_rows(
        classified_df.select("page_id", "rule", "wildcard", "verdict")
    ) == [
        *[(None, "b/c", None, "block")] * 2,
        (1, "d/*", None, "block"),
        (2, None, "* /? *", "allow"),
        (3, None, None, "block"),
    ]
    assert classify_urls(pages_df.limit(0), wildcards=()).collect() == []
