"""Tests for text classifiers, topic models and word vectors. Texts built here are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from signalyard import session
from signalyard.functions.distributions import exp_digamma
from signalyard.models import text, topics, word_vectors
from signalyard.operators import blocks, joins
from signalyard.plans import language as plans
from signalyard.plans.features import tokens_and_bigrams
from signalyard.sources.local import create_local_dataframe
from tests.points import area_under_roc
from tests.support import (
    assert_same_rows,
    at,
    finished_tasks,
    number_lines,
    collect_rows,
    write_table,
)


def generate_topic_documents(count: int) -> list[list[str]]:
    """Generate tokenized documents, each from one of three topics identified by word prefix."""
    rng = random.Random(5)
    prefixes = ("xyz"[n % 3] for n in range(count))
    return [
        ["the", *(f"{prefix}{rng.randrange(20)}" for _ in range(12))]
        for prefix in prefixes
    ]


def test_text_classifier_separates_training_documents(spark, tables):
    scored = plans.text_classifier(spark, tables).toPandas()
    labelled = scored.dropna()
    assert (
        len(labelled) < len(scored)
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    assert (
        area_under_roc(labelled.probability.to_numpy(), labelled.quality.to_numpy())
        >= 0.85
    )


def test_text_classifier_ignores_case_word_order_and_ascii_whitespace(spark, tmp_path):
    texts = ["Good words", "bad bad", "WORDS\n good ", None, "", "words good"]
    write_table(
        tmp_path, "documents", number_lines(texts), "doc_id bigint, text string"
    )
    labels = [(1, 1), (2, 0), (3, 7), (4, None), (99, 1)]
    folder = write_table(tmp_path, "labels", labels, "doc_id bigint, quality int")
    _, qualities, probs, predictions = zip(
        *collect_rows(plans.text_classifier(spark, folder))
    )
    assert qualities == (1, 0, None, None, None, None) and predictions[:2] == (1, 0)
    assert probs[0] == probs[2] != probs[5] and probs[3] == probs[4]


def test_cross_validation_selects_best_out_of_fold_auc(spark, tables, reports):
    trials = plans.text_classifier_cross_validation(spark, tables).toPandas()
    assert (
        trials.groupby("doc_id").fold.agg(["size", "nunique"]).eq([6, 1]).all(axis=None)
    )
    for _, param_trials in trials.groupby(["buckets", "penalty"]):
        fold_aucs = [
            area_under_roc(fold.probability.to_numpy(), fold.quality.to_numpy())
            for _, fold in param_trials.groupby("fold")
        ]
        assert param_trials.mean_auc.unique() == pytest.approx([np.mean(fold_aucs)])
    chosen = trials[trials.chosen]
    assert (
        len(chosen) * 6 == len(trials)
        and chosen.mean_auc.min() == trials.mean_auc.max() >= 0.7
    )
    unlabelled_df = spark.read.parquet(
        reports("text cross validation")[0]["unlabelled_scores"]
    )
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert unlabelled_df.count() + len(chosen) == documents.count()


def test_fold_is_scored_by_model_trained_only_on_other_fold(spark):
    rows = [
        (n, " ".join(words), int(n % 3 == 0))
        for n, words in enumerate(generate_topic_documents(30))
    ]
    rows += [(30, None, 1), (31, "", 0), (32, rows[0][1], 0)]
    labelled = create_local_dataframe(spark, rows, "id bigint, text string, label int")
    cv_result = text.cross_validate_text_classifier(
        labelled, "id", "label", [50], [0.1]
    )
    folds_df = labelled.join(cv_result.trials.select("id", "fold"), "id")
    model = text.fit_text_classifier(folds_df.where("fold = 1"), "label", 50, 0.1)
    expected = text.score_texts(model, folds_df.where("fold = 0"))
    actual = cv_result.trials.where("fold = 0")
    assert_same_rows(
        *(collect_rows(df.select("id", "probability")) for df in (actual, expected))
    )


def test_exp_digamma_matches_numerical_log_gamma_derivative():
    values = np.array([0.05, 0.5, 1.0, 7.0, 300.0])
    derivatives = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / x / 2e-5 for x in values
    ]
    assert exp_digamma(values) == pytest.approx(np.exp(derivatives), rel=1e-3, abs=0)


def test_topic_model_recovers_synthetic_topics(spark, monkeypatch, reports):
    monkeypatch.setattr(blocks, "ENTRIES_PER_BLOCK", 7)
    texts = [*generate_topic_documents(300), [], ["the"], ["x0", "skip"] * 5000]
    documents = create_local_dataframe(
        spark, number_lines(texts), "id bigint, words array<string>"
    )
    model = topics.TopicModel.fit(
        documents, "id", ["the", "skip"], topics.TopicSettings(topics=6)
    )
    result = model.leading_terms().toPandas()
    prefixes = [
        set(terms.str[0])
        for _, terms in result[result.term_rank <= 5].groupby("topic").term
    ]
    assert all({prefix} in prefixes for prefix in "xyz")
    sizes = result[
        ["document_count", "vocabulary_size", "token_count"]
    ].drop_duplicates()
    assert sizes.to_numpy().tolist() == [[301, 60, 300 * 12 + 5000]]
    log_likelihoods = [
        metrics["log_likelihood"] for metrics in reports("topic iteration")
    ]
    assert (
        log_likelihoods[0]
        < log_likelihoods[-1]
        == pytest.approx(-3600 * math.log(20), rel=0.05)
    )


def test_topic_model_returns_twenty_topics_with_ten_descending_weights(spark, tables):
    result = plans.topic_model(spark, tables).toPandas()
    weights = result.pivot(
        index="topic", columns="term_rank", values="weight"
    ).to_numpy()
    assert weights.shape == (20, 10) and (np.diff(weights) <= 0).all()
    assert "the" not in set(result.term)


def test_topic_mixtures_outperform_unigram_baseline(spark, large_tables, reports):
    result = collect_rows(plans.text_topic_mixtures(spark, large_tables))
    token_rows = collect_rows(
        tokens_and_bigrams(spark, large_tables).select("post_id", "kept_words")
    )
    freqs = Counter(word for _, words in token_rows for word in words)
    vocab = {
        word: n
        for n, word in enumerate(sorted(freqs, key=lambda w: (-freqs[w], w))[:10_000])
    }
    occurrences = []
    for (post_id, count, mixture), (expected_id, words) in zip(
        result, token_rows, strict=True
    ):
        term_ids = [vocab[word] for word in words if word in vocab]
        assert (post_id, count, mixture is None) == (
            expected_id,
            len(term_ids),
            not term_ids,
        )
        assert not term_ids or (
            min(mixture) >= 0.0999 / (count + 2) and abs(sum(mixture) - 1) < 1e-9
        )
        occurrences += [(term_id, mixture) for term_id in term_ids]
    tokens, mixtures = map(np.array, zip(*occurrences))
    term_topic_counts = np.zeros((len(vocab), 20))
    np.add.at(term_topic_counts, tokens, mixtures)
    probs = (
        (term_topic_counts / term_topic_counts.sum(axis=0))[tokens] * mixtures
    ).sum(axis=1)
    assert np.log(probs * len(tokens) / np.bincount(tokens)[tokens]).mean() >= 0.9
    (metrics,) = reports("topic model")
    assert metrics["perplexity"] == pytest.approx(
        np.exp(-metrics["log_likelihood"] / len(tokens))
    )
    assert (
        metrics["log_likelihood"] > np.log(probs).sum()
        and len(metrics["top_terms"]) == 20
    )


def test_texts_with_only_stop_words_have_null_mixture(spark, tmp_path):
    folder = write_table(
        tmp_path, "posts", [(1, at(0), "t", 1, "The"), (2, at(0), "t", 1, None)]
    )
    assert collect_rows(plans.text_topic_mixtures(spark, folder)) == [
        (1, 0, None),
        (2, 0, None),
    ]


def test_synonyms_share_topic_and_text_vectors_average_word_vectors(spark, tmp_path):
    bodies = [*map(" ".join, generate_topic_documents(900)), None, "X1 once"]
    posts = [(n, at(n), "chat", 1, body) for n, body in enumerate(bodies)]
    folder = write_table(tmp_path, "posts", posts + posts[:3])
    result = plans.word_vectors_and_synonyms(spark, folder, "x1").toPandas()
    by_kind = dict(list(result.groupby("kind")))
    neighbours = by_kind["synonym"].sort_values("synonym_rank").word
    assert len(neighbours) == 40 and neighbours[:19].str.startswith("x").all()
    vectors = by_kind["word"].set_index("word").vector
    text_vectors = by_kind["text"].set_index("post_id").vector
    assert len(text_vectors) == len(bodies) and not text_vectors[900].any()
    assert text_vectors[901] == pytest.approx(vectors["x1"] / 2)


def test_every_word_meeting_min_count_has_a_vector(spark):
    texts = [([f"w{n}", f"w{(n + 1) % 3000}"],) for n in range(3000)] + [
        (["alone"],)
    ] * 2
    documents = create_local_dataframe(
        spark, [*texts, (["once"],)], "words array<string>"
    )
    vectors = word_vectors.fit_word_vectors(documents, size=4, passes=2)
    vector_by_word = dict(collect_rows(vectors))
    assert vector_by_word.pop("alone") == (0, 0, 0, 0)
    assert len(vector_by_word) == 3000 and all(map(any, vector_by_word.values()))
    with pytest.raises(ValueError, match="no vector"):
        word_vectors.nearest_words(vectors, "once", 1)


def test_cooccurrence_counting_splits_single_partition_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 200)
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(400)}" for _ in range(10)] for _ in range(300)]
    texts += [["a", "a", None, "b", None, "a"], ["alone"], [], None]
    documents = create_local_dataframe(
        spark, enumerate(texts), "id int, words array<string>"
    ).coalesce(1)
    with finished_tasks(spark) as tasks:
        pairs = word_vectors._count_cooccurrences(documents, window=3)
    expected = Counter(
        (word, context_word)
        for words in filter(None, texts)
        for position, word in enumerate(words)
        for context_position, context_word in enumerate(words)
        if 0 < abs(position - context_position) <= 3
    )
    actual = collect_rows(word_vectors._neighbour_counts(pairs))
    assert_same_rows(actual, [(*pair, count) for pair, count in expected.items()])
    assert (
        max(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < len(actual) / 10
    )
    assert (
        max(task.shuffleReadMetrics().recordsRead() for task in tasks)
        < len(actual) / 10
    )


def test_text_vectors_avoid_shuffle_skew_on_frequent_word(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    vectors = create_local_dataframe(
        spark, [("the", [1.0, 2.0])], "word string, vector array<double>"
    )
    documents = spark.range(200).selectExpr(
        "id", "array_repeat('the', int(50 + id % 2)) AS words"
    )
    with session.scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with finished_tasks(spark) as tasks:
            means = collect_rows(word_vectors.text_vectors(vectors, documents, "id"))
    assert_same_rows(means, [(n, (1.0, 2.0)) for n in range(200)])
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 1000


@pytest.mark.parametrize("words_per_block", [1, 1000])
def test_text_vectors_match_expected_values(spark, monkeypatch, words_per_block):
    monkeypatch.setattr(session, "ROWS_PER_TASK", words_per_block)
    vector_rows = [("a", [1.0, 2.0]), ("b", [3.0, -4.0]), ("unused", [9.0, 9.0])]
    texts = [
        ("x", ["a", "b"]),
        ("y", ["a", "?", None, "a"]),
        ("empty", []),
        ("null", None),
    ]
    texts += [("unknown", ["?"]), ("twice", ["a"]), ("twice", ["b"]), (None, ["b"])]
    vectors = create_local_dataframe(
        spark, vector_rows, "word string, vector array<double>"
    )
    documents = create_local_dataframe(spark, texts, "name string, words array<string>")
    expected = [
        ("x", (2.0, -1.0)),
        ("y", (0.5, 1.0)),
        ("twice", (4.0, -2.0)),
        (None, (3.0, -4.0)),
    ]
    expected += [(name, (0.0, 0.0)) for name in ("empty", "null", "unknown")]
    assert_same_rows(
        collect_rows(word_vectors.text_vectors(vectors, documents, "name")), expected
    )
    oov_df = documents.where("name = 'unknown'")
    assert collect_rows(word_vectors.text_vectors(vectors, oov_df, "name")) == [
        ("unknown", (0, 0))
    ]
    assert not collect_rows(
        word_vectors.text_vectors(vectors, documents.limit(0), "name")
    )
