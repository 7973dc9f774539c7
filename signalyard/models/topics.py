"""Latent Dirichlet allocation (LDA) by variational Bayes (Blei, Ng and Jordan, 2003).

Each iteration is one pass over all documents. Tasks allocate each document's term counts across
topics and return only the totals per term and topic, so the result size is bounded by the vocabulary.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.features.text import fit_vocabulary, term_counts
from signalyard.functions.distributions import exp_digamma
from signalyard.operators.blocks import (
    matrix_to_list_array,
    equal_length_blocks,
    sum_over_batches,
)
from signalyard.operators.sampling import SEED
from signalyard.reporting import report
from signalyard.session import tasks_for_rows
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import materialize_with_metrics

STEPS_PER_DOCUMENT = 15
TOP_TERMS = 10


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters, including the document-topic and topic-term Dirichlet priors."""

    topics: int = 20
    vocabulary_size: int = 10_000
    iterations: int = 10
    text_prior: float | None = None
    term_prior: float | None = None
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.topics, self.vocabulary_size, self.iterations) < 1
            or min(self.priors()) <= 0
        ):
            raise ValueError("the sizes and the priors must be positive")

    def priors(self) -> list[float]:
        """Return the document-topic and topic-term priors, each defaulting to ``1 / topics``."""
        configured_priors = (self.text_prior, self.term_prior)
        return [
            1 / self.topics if prior is None else prior for prior in configured_priors
        ]


def _dirichlet_mean(concentrations: np.ndarray) -> np.ndarray:
    return concentrations / concentrations.sum(axis=1, keepdims=True)


def _term_weights(topics: np.ndarray) -> np.ndarray:
    return (
        exp_digamma(topics) / exp_digamma(topics.sum(axis=1, keepdims=True))
    ).T.copy()


def _allocate_topic_counts(
    counts: np.ndarray, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the expected counts per document, term and topic, given the topic-term weights."""
    concentrations = np.ones_like(weights[:, 0])
    for _ in range(STEPS_PER_DOCUMENT):
        doc_topic_weights = exp_digamma(concentrations)
        scaled_counts = counts / (
            np.einsum("dwt,dt->dw", weights, doc_topic_weights) + 1e-100
        )
        concentrations = prior + doc_topic_weights * np.einsum(
            "dw,dwt->dt", scaled_counts, weights
        )
    return weights * doc_topic_weights[:, None] * scaled_counts[:, :, None]


def _run_e_step(
    corpus: DataFrame, topics: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Compute the expected topic-term counts and the corpus log-likelihood."""
    weights = _term_weights(topics)
    term_probs = _dirichlet_mean(topics).T.copy()

    def compute_batch_stats(*columns: pa.ListArray) -> np.ndarray:
        expected_counts = np.zeros(weights.shape)
        log_likelihood = 0.0
        for terms, counts in equal_length_blocks(*columns):
            topic_counts = _allocate_topic_counts(counts, weights[terms], prior)
            np.add.at(expected_counts, terms, topic_counts)
            topic_probs = _dirichlet_mean(prior + topic_counts.sum(axis=1))
            log_likelihood += (
                counts * np.log(np.einsum("dwt,dt->dw", term_probs[terms], topic_probs))
            ).sum()
        return np.append(expected_counts, log_likelihood)

    sums = sum_over_batches(corpus, compute_batch_stats, (topics.size + 1,))
    return sums[:-1].reshape(weights.shape).T, float(sums[-1])


def fit_topics(
    corpus: DataFrame, num_terms: int, settings: TopicSettings
) -> tuple[np.ndarray, float]:
    """Fit LDA and return the topic-term Dirichlet parameters and the corpus log-likelihood.

    ``corpus`` holds the ``term_indices`` and ``term_counts`` of each document.
    """
    doc_topic_prior, topic_term_prior = settings.priors()
    topics = np.random.default_rng(settings.seed).gamma(
        100, 0.01, (settings.topics, num_terms)
    )
    expected_counts, log_likelihood = _run_e_step(corpus, topics, doc_topic_prior)
    for iteration in range(1, settings.iterations + 1):
        topics = topic_term_prior + expected_counts
        expected_counts, log_likelihood = _run_e_step(corpus, topics, doc_topic_prior)
        report("topic iteration", iteration=iteration, log_likelihood=log_likelihood)
    return topics, log_likelihood


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and its training ``corpus`` of term counts keyed by document."""

    corpus: DataFrame
    words: dict[int, str]
    topics: np.ndarray
    text_prior: float
    sizes: dict[str, int]
    log_likelihood: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        key_col: str,
        stop_words: Sequence[str],
        settings: TopicSettings = TopicSettings(),
    ) -> Self:
        """Fit a topic model on the documents' most frequent ``words``, excluding stop words."""
        filtered_words = F.filter("words", lambda word: ~word.isin(list(stop_words)))
        tokens_df = documents.select(key_col, filtered_words.alias("words"))
        vocabulary, vocab_metrics = materialize_with_metrics(
            fit_vocabulary(tokens_df, settings.vocabulary_size),
            vocabulary_size=F.count("*"),
            token_count=F.coalesce(F.sum("occurrences"), F.lit(0)),
        )
        num_partitions = tasks_for_rows(
            documents.sparkSession, vocab_metrics["token_count"]
        )
        corpus, corpus_metrics = materialize_with_metrics(
            term_counts(tokens_df, key_col, vocabulary).repartition(
                num_partitions, key_col
            ),
            document_count=F.count_if(F.size("term_indices") > 0),
        )
        topics, log_likelihood = fit_topics(
            corpus.drop(key_col), max(vocab_metrics["vocabulary_size"], 1), settings
        )
        index_to_word = dict(vocabulary.select("term_index", "word").collect())
        model = cls(
            corpus,
            index_to_word,
            topics,
            settings.priors()[0],
            corpus_metrics | vocab_metrics,
            log_likelihood,
        )
        report(
            "topic model",
            **model.sizes,
            log_likelihood=log_likelihood,
            perplexity=math.exp(-log_likelihood / max(vocab_metrics["token_count"], 1)),
            top_terms=[
                [index_to_word[term] for term in terms]
                for terms in model._ranked(TOP_TERMS)
            ],
        )
        return model

    def _ranked(self, num_terms: int) -> np.ndarray:
        return np.argsort(-self.topics, kind="stable")[
            :, : min(num_terms, len(self.words))
        ]

    def leading_terms(self, num_terms: int = TOP_TERMS) -> DataFrame:
        """Return the top terms per ``topic``, with corpus counts and log-likelihood per document."""
        term_probs = _dirichlet_mean(self.topics)
        rows = [
            (topic, rank, self.words[term], term_probs[topic, term])
            for topic, terms in enumerate(self._ranked(num_terms))
            for rank, term in enumerate(terms, start=1)
        ]
        schema = "topic int, term_rank int, term string, weight double"
        mean_log_likelihood = self.log_likelihood / max(self.sizes["document_count"], 1)
        return (
            create_local_dataframe(self.corpus.sparkSession, rows, schema)
            .withColumns(
                {name: F.lit(size).cast("bigint") for name, size in self.sizes.items()}
            )
            .withColumn("log_likelihood_per_document", F.lit(mean_log_likelihood))
        )

    def mixtures(self) -> DataFrame:
        """Return each document's key, ``term_count`` and expected topic distribution.

        The distribution, ``topic_shares``, is null for documents with no vocabulary terms.
        """
        weights = _term_weights(self.topics)
        prior = self.text_prior

        @F.arrow_udf("term_count int, topic_shares array<double>")
        def infer_topics(indices: pa.Array, counts: pa.Array) -> pa.Array:
            doc_indices = pa.ListArray.from_arrays(
                indices.offsets, indices.value_parent_indices()
            )
            doc_lengths = np.zeros(len(indices), np.int32)
            topic_counts = np.zeros((len(indices), weights.shape[1]))
            for terms, block_counts, rows in equal_length_blocks(
                indices, counts, doc_indices
            ):
                doc_lengths[rows[:, 0]] = block_counts.sum(axis=1)
                topic_counts[rows[:, 0]] = _allocate_topic_counts(
                    block_counts, weights[terms], prior
                ).sum(axis=1)
            topic_probs = pc.if_else(
                doc_lengths > 0,
                matrix_to_list_array(_dirichlet_mean(prior + topic_counts)),
                None,
            )
            return pa.StructArray.from_arrays(
                [doc_lengths, topic_probs], ["term_count", "topic_shares"]
            )

        inferred_df = self.corpus.withColumn(
            "inferred", infer_topics("term_indices", "term_counts")
        )
        return inferred_df.select(self.corpus.columns[0], "inferred.*")


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")
