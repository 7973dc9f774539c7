"""Test near-duplicate grouping against brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from signalyard.llm import near_duplicates, queries
from signalyard.llm.minhash import CirculantMinHash, SimilarityConfig
from signalyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from signalyard.sources.tables import load
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_rows


def brute_force_near_duplicates(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, a), (right_id, b) in combinations(shingles.items(), 2):
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n]))
        for n in sorted(shingles)
    ]


def make_duplicate_groups() -> list[tuple]:
    """Generate a tree, chain and star of near-duplicates, plus templated pages and exact copies."""
    rng = random.Random(3)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        return replace_words(
            words, rng.sample(range(len(words)), num_edits), rng.getrandbits(40)
        )

    tree, chain, star, template = [[generate_words(120, seed)] for seed in range(4)]
    for _ in range(150):
        tree.append(mutate(rng.choice(tree), rng.randint(1, 3)))
    for _ in range(40):
        chain.append(mutate(chain[-1], 2))
        star.append(mutate(star[0], 2))
        template.append(
            template[0] + generate_words(rng.randint(10, 40), rng.getrandbits(40))
        )
    texts = [
        " ".join(words) for words in tree + chain + star + template[1:] + star[:1] * 130
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


def test_signature_is_minimum_per_shift_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash(SimilarityConfig())
    config = SimilarityConfig()
    words = generate_words(3000, 1)
    left, right = (
        config.shingles(" ".join(tokens).encode()) for tokens in (words, words[1000:])
    )
    positions = minhash.first[left >> 44]
    signature = minhash.signature(left)
    for shift in (0, 1, 99):
        assert signature[shift] == np.roll(minhash.second, -shift)[positions].min()
    assert (signature == minhash.signature(right)).mean() == pytest.approx(
        2 / 3, abs=0.1
    )


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1])
def test_lsh_banding_bounds_false_negative_probability(threshold):
    num_bands, rows_per_band = SimilarityConfig(threshold).banding()
    assert (1 - threshold**rows_per_band) ** num_bands <= 1e-6


@pytest.mark.parametrize("slice_documents", [512, 7])
def test_groups_match_brute_force(spark, slice_documents):
    groups = find_near_duplicate_groups(
        documents(spark, make_duplicate_groups()), slice_documents=slice_documents
    )
    assert collect_rows(groups) == brute_force_near_duplicates(
        make_duplicate_groups(), 80
    )


def test_groups_match_brute_force_without_anchors(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CLOSEST_ANCHORS", 0)
    groups = find_near_duplicate_groups(
        documents(spark, make_duplicate_groups()), slice_documents=20
    )
    assert collect_rows(groups) == brute_force_near_duplicates(
        make_duplicate_groups(), 80
    )


def test_query_matches_brute_force(spark, tables):
    rows = collect_rows(load(spark, tables, "documents").select("doc_id", "text"))
    assert collect_rows(
        queries.near_duplicate_components(spark, tables)
    ) == brute_force_near_duplicates(rows, 85)


def test_threshold_is_inclusive_and_short_and_long_texts_are_compared_in_full(spark):
    first_doc = generate_words(104, 1)
    second_doc = generate_words(104, 2)
    long_doc = generate_words(150_000, 3)
    word_lists = [
        first_doc,
        first_doc[:89],
        second_doc,
        second_doc[:88],
        long_doc,
        long_doc[9000:],
        long_doc[:100_000],
    ]
    texts = [
        *map(" ".join, word_lists),
        "A b",
        "a\x0b B\n",
        "É",
        "é",
        "a\xa0b",
        "",
        "",
        " ",
        None,
        None,
    ]
    rows = list(enumerate(texts, start=-3))
    groups = collect_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(0.85))
    )
    assert groups == brute_force_near_duplicates(rows, 85)
    assert [doc_id for doc_id, *_, is_canonical in groups if not is_canonical] == [
        -2,
        2,
        5,
    ]


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
    ]
    rows += [(5, "c"), (5, "d")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert collect_rows(deduplicated.select("doc_id", "text")) == [
        *rows[:3],
        (4, None),
        (5, "d"),
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
