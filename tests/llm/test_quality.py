"""Test boosted trees against a recursive traversal, and the classifier's held-out accuracy."""

import zlib

import numpy as np
import pytest

from signalyard.llm import queries
from signalyard.llm.boosting import BoostingSettings, fit_boosted_trees
from signalyard.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from signalyard.sources.local import create_local_dataframe
from signalyard.sources.tables import load
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, write_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = (features[:, 0] * features[:, 1] > 0.1).astype(int)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingSettings(feature_share=1)
    )
    probabilities = model.probabilities(features[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.95

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        go_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if go_right else 1))

    margins = [
        model.bias + sum(get_leaf_value(tree, row) for tree in range(80))
        for row in features[2000:2020]
    ]
    assert probabilities[:20] == pytest.approx(1 / (1 + np.exp(-np.array(margins))))


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(FEATURE_NAMES, text_statistics(b"Go go home.\n\nGo go home.\n1 | 2"))
    )
    expected = {
        "capital_share": 2 / 30,
        "symbol_share": 1 / 30,
        "words": 9,
        "longest_word": 5,
        "distinct_word_share": 5 / 9,
        "top_word_share": 4 / 9,
        "doubled_word_share": 2 / 9,
        "repeated_trigram_share": 1 / 9,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert np.isfinite(text_statistics(b"")).all() and len(text_statistics(b"")) == len(
        FEATURE_NAMES
    )


def test_predicts_held_out_labels_without_leakage(spark, tables, tmp_path):
    scores = collect_rows(queries.quality_scores(spark, tables))
    labels = dict(
        collect_rows(load(spark, tables, "labels").select("doc_id", "quality"))
    )
    for doc_id, held_out, score, prediction in scores:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and prediction == (
            score >= 0.3
        )
    test_predictions = {
        n: prediction
        for n, held_out, _, prediction in scores
        if held_out and n in labels
    }
    assert (
        np.mean(
            [
                prediction == labels[doc_id]
                for doc_id, prediction in test_predictions.items()
            ]
        )
        >= 0.93
    )
    flipped_labels = [
        (n, 1 - label if n in test_predictions else label)
        for n, label in labels.items()
    ]
    doc_rows = collect_rows(load(spark, tables, "documents").select("doc_id", "text"))
    write_table(tmp_path, "documents", doc_rows, DOCUMENTS_SCHEMA)
    table_dir = write_table(tmp_path, "labels", flipped_labels, LABELS_SCHEMA)
    assert collect_rows(queries.quality_scores(spark, table_dir)) == scores


def test_caps_training_sample_and_scores_edge_cases(spark, reports):
    # The synthetic spam documents repeat a single word.
    rows = [
        (n, generate_text(3 + n % 7, n) if n % 2 else "BUY!! " * (20 + n))
        for n in range(200)
    ]
    label_rows = [(n, n % 2) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (3, 7),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        create_local_dataframe(spark, label_rows, LABELS_SCHEMA), "text"
    )
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, rows * 2), "quality"), labels_df, 80
    )
    assert 60 <= reports("quality model")[0]["training_rows"] <= 80
    edge_case_rows = [
        (None, generate_text(30_000, 1)),
        (1, None),
        (2, ""),
        *[(3, "BUY!! " * 10**5)] * 2,
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows), "score", "accepted"),
        model,
    )
    assert_conflicting_columns_preserved(scored_df)
    clean_score, null_score, empty_score, *spam_scores = (
        row[1] for row in collect_rows(scored_df.select("doc_id", "score"))
    )
    assert (
        clean_score > 0.7
        and 0 <= null_score == empty_score <= 1
        and spam_scores[0] == spam_scores[1] < 0.3
    )


def test_score_is_one_half_without_labels_and_threshold_is_inclusive(spark):
    docs_df = documents(spark, [(1, "text")])
    model = fit_quality_model(docs_df, create_local_dataframe(spark, [], LABELS_SCHEMA))
    assert collect_rows(score_quality(docs_df, model, threshold=0.5)) == [
        (1, "text", 0.5, True)
    ]
    assert score_quality(docs_df.limit(0), model).collect() == []
