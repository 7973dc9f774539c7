"""Test seed matching and alignment against a reference Smith-Waterman. All data is synthetic."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm import decontamination, queries
from signalyard.llm.alignment import align
from signalyard.llm.decontamination import ContaminationConfig, find_leaks
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import load
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"
WORDS = st.lists(st.integers(0, 3), max_size=14)


def smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def collect_leaks(
    spark, texts: list[list[str]], items: list[list[str]], config=ContaminationConfig()
) -> list[list]:
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = find_leaks(
        docs,
        create_local_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
        config,
    )
    return [list(map(tuple, row.leaks)) for row in result.orderBy("doc_id").collect()]


@settings(database=None, deadline=None, max_examples=300)
@given(WORDS, WORDS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )
    assert not score or smith_waterman(item, passage[start + 1 : end]) < score


def test_detects_edited_copies_and_ignores_short_quotes(spark):
    item = generate_words(40, 1)
    long_item = generate_words(400, 2)
    padding = generate_words(100, 3)
    passages = [
        [f"“{word.upper()}”," for word in item],
        replace_words(item, list(range(4, 36, 5)), seed=4),
        item[:10] + item[13:30] + generate_words(4, 5) + item[30:],
        long_item[100:160],
        item + padding + item,
        item[:12],
        item[::-1],
    ]
    assert collect_leaks(
        spark, [padding + passage + padding for passage in passages], [item, long_item]
    ) == [
        [(0, 1.0, 100, 139)],
        [(0, (2 * 33 - 7) / 80, 100, 139)],
        [(0, (2 * 37 - 3 - 4) / 80, 100, 140)],
        [(1, 60 / 400, 100, 159)],
        [(0, 1.0, 100, 139), (0, 1.0, 240, 279)],
        [],
        [],
    ]


def test_detects_leaks_despite_frequent_seeds_and_ignores_templates(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    template = generate_words(12, 1)
    items = [template + generate_words(20, seed) for seed in range(10, 22)]
    edited_copy = replace_words(items[3], [15, 22, 29], seed=2)
    texts = [
        (edited_copy if n % 3 == 0 else template) + generate_words(9, 100 + n)
        for n in range(90)
    ]
    leaks_per_doc = collect_leaks(spark, texts, items)
    assert [[leak[0] for leak in leaks] for leaks in leaks_per_doc] == [
        [3],
        [],
        [],
    ] * 30


def test_handles_edge_case_rows(spark):
    item = " ".join(generate_words(20, 1))
    long_text = " ".join(generate_words(200_000, 2))
    item_rows = [
        (7, item),
        (5, item.upper()),
        (None, "北京是首都"),
        (1, None),
        (2, ""),
        (3, "too short"),
    ]
    benchmark = with_conflicting_columns(
        create_local_dataframe(spark, item_rows, ITEMS_SCHEMA), "words"
    )
    doc_rows = [
        (None, item),
        (None, "too short"),
        (1, None),
        (2, ""),
        (3, f"{long_text} {item}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, doc_rows + [(4, "对，北京是首都。")] * 2),
        "leaks",
        "contaminated",
    )
    result = find_leaks(docs, benchmark)
    assert_conflicting_columns_preserved(result)
    expected = [
        (None, ()),
        (None, (5,)),
        (1, ()),
        (2, ()),
        (3, (5,)),
        (4, (None,)),
        (4, (None,)),
    ]
    assert collect_rows(result.select("doc_id", "leaks.item_id")) == expected
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert (
        collect_rows(find_leaks(docs, benchmark.limit(0)).select("contaminated"))
        == [(False,)] * 7
    )


def test_query_matches_brute_force_alignment_of_pairs_sharing_a_trigram(spark, tables):
    def load_tokenized(table_name: str, id_col: str) -> list[tuple]:
        rows = collect_rows(load(spark, tables, table_name).select(id_col, "text"))
        tokenized = [
            (row_id, re.findall(r"[^\W_]+", text.casefold())) for row_id, text in rows
        ]
        return [
            (row_id, words, set(zip(words, words[1:], words[2:])))
            for row_id, words in tokenized
        ]

    items = load_tokenized("benchmark", "item_id")
    expected = {
        doc_id
        for doc_id, words, doc_trigrams in load_tokenized("documents", "doc_id")
        for _, item, item_trigrams in items
        if item_trigrams & doc_trigrams
        and smith_waterman(item, words) >= max(len(item), 20)
    }
    contaminated_docs = queries.benchmark_leaks(spark, tables).where("contaminated")
    assert {row.doc_id for row in contaminated_docs.collect()} == expected != set()
