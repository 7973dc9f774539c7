"""Classify document quality with boosted trees over full-text statistics.

The features describe structure rather than vocabulary, so one model covers all alphabetic
languages. The model is trained on a bounded sample of labelled documents and has a small, fixed
size. Scoring is a single pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import deterministic_uniform
from signalyard.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from signalyard.llm.rows import with_struct_fields
from signalyard.llm.words import (
    distinct,
    limit_arrow_batch_size,
    ngram_hashes,
    make_text_udf,
    iter_utf8_texts,
    word_hashes,
)
from signalyard.operators.blocks import as_numpy
from signalyard.operators.joins import lookup_side
from signalyard.reporting import report

MAX_TRAINING_ROWS = 100_000
DEFAULT_QUALITY_THRESHOLD = 0.3

_BYTE_CLASSES = {
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(codes)) for codes in _BYTE_CLASSES.values()], float
)
_SHORT_WORD_BYTES = 3

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_diversity",
    "words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(text: bytes) -> np.ndarray:
    """Compute the ``FEATURE_NAMES`` vector for UTF-8 text; ratios with a zero denominator are 0."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = word_hashes(words)
    term_counts = np.unique(hashes, return_counts=True)[1]
    trigrams = ngram_hashes(hashes, 3)
    features = (
        1 - byte_freqs @ byte_freqs,
        len(words),
        lengths.sum() / word_count,
        lengths.max(initial=0),
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / word_count,
        len(term_counts) / word_count,
        term_counts.max(initial=0) / word_count,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        (len(trigrams) - len(distinct(trigrams))) / word_count,
        len(words) / line_count,
        (len(lines) - len(set(lines))) / line_count,
        sum(line[-1] in b'.!?"' for line in lines) / line_count,
    )
    return np.concatenate([_BYTE_CLASS_MASKS @ byte_freqs, features])


def _sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids, pre-filtering to keep the sort input small."""
    valid = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    deduplicated = valid.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample_key = deterministic_uniform(seed, "doc_id")
    candidates = deduplicated.where(sample_key * deduplicated.count() < max_rows)
    return candidates.orderBy(sample_key, "doc_id").limit(max_rows)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` (1 good, 0 junk) from text, joined on ``doc_id``.

    Training uses a deterministic random sample of at most ``max_rows`` labelled documents, and only
    their features are collected to the driver. Labels that are null, not 0 or 1, or have no
    matching document are ignored. Ids are deduplicated, keeping the lowest label. With no labels,
    every text scores 0.5. Other columns of either table are never read.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = lookup_side(_sample_labels(labels, max_rows, settings.seed))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    labelled = labelled.withColumn(
        "figures", make_text_udf(text_statistics, "array<double>")("text")
    )
    examples = labelled.groupBy("doc_id", "quality").agg(
        F.min("figures").alias("figures")
    )
    table = examples.toArrow().sort_by("doc_id")
    features = as_numpy(table["figures"]).reshape(-1, len(FEATURE_NAMES))
    targets = as_numpy(table["quality"])
    report("quality model", training_rows=len(targets), good_rows=int(targets.sum()))
    return fit_boosted_trees(features, targets, settings)


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``accepted``.

    The threshold is inclusive. Null text is scored as an empty string. Scores depend only on the
    text, so identical texts get identical scores. Duplicate rows are preserved.
    """

    @F.arrow_udf("score double, accepted boolean")
    def score_batch(texts: pa.Array) -> pa.Array:
        features = [text_statistics(text) for text in iter_utf8_texts(texts)]
        scores = model.probabilities(np.reshape(features, (-1, len(FEATURE_NAMES))))
        return pa.StructArray.from_arrays(
            [scores, scores >= threshold], ["score", "accepted"]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, score_batch("text"))
