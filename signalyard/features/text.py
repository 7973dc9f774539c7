"""Tokenization, vocabulary fitting and term weighting."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.text import lowercase_words, split_non_empty
from signalyard.operators.blocks import as_numpy
from signalyard.operators.joins import lookup_side, lookup_side_with_metrics
from signalyard.operators.projection import evaluate_once

# The most common English function words.
STOP_WORDS = tuple("a an and as at by for in is it of on that the to was with".split())

# Vocabularies whose words total up to this size are broadcast; larger ones are joined.
MAX_SHARED_VOCABULARY_BYTES = 8 * 2**20

_NO_BUCKET = -1


def ngrams(words: str, size: int) -> Column:
    """Return the space-joined n-grams of ``size`` words; empty if there are too few words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(
        starts,
        lambda _, pos: F.concat_ws(" ", *(F.get(words, pos + i) for i in range(size))),
    )


def tokenize(
    texts: DataFrame,
    key: str,
    text: str,
    stop_words: Sequence[str] = STOP_WORDS,
    token_separator: str = r"\W+",
) -> DataFrame:
    """Lowercase and tokenize each text into four arrays, preserving order and duplicates.

    ``words`` is split on whitespace and ``plain_tokens`` on the ``token_separator`` regex.
    ``kept_words`` is ``words`` without stop words, and ``bigrams`` holds adjacent word pairs.
    """
    lowercased = texts.select(key, F.lower(text).alias("lowered"))
    tokenized = evaluate_once(
        lowercased,
        key,
        words=split_non_empty("lowered", r"\s+"),
        plain_tokens=split_non_empty("lowered", token_separator),
    )
    filtered_words = F.filter("words", lambda word: ~word.isin(list(stop_words)))
    return tokenized.withColumns(
        {"kept_words": filtered_words, "bigrams": ngrams("words", 2)}
    )


def fit_vocabulary(
    documents: DataFrame, size: int, min_documents: int = 1
) -> DataFrame:
    """Return the ``size`` most frequent ``words`` found in at least ``min_documents`` documents.

    Terms are indexed from 0 by descending ``occurrences``. Ties are broken by word, so the
    vocabulary is deterministic.
    """
    # Appending each document's distinct words gives term and document frequency in one pass.
    exploded = documents.select(
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "place", "word"
        ),
    )
    top_terms = (
        exploded.groupBy("word")
        .agg(
            F.expr("count_if(place < length) AS occurrences"),
            F.expr("count_if(place >= length) AS documents"),
        )
        .where(F.col("documents") >= min_documents)
        .orderBy(F.desc("occurrences"), "word")
        .limit(size)
    )
    entry = F.struct(
        (-F.col("occurrences")).alias("rarity"), "word", "occurrences", "documents"
    )
    ranked = top_terms.select(F.sort_array(F.collect_list(entry)).alias("terms"))
    return ranked.select(F.posexplode("terms").alias("term_index", "term")).select(
        "term_index", "term.word", "term.occurrences", "term.documents"
    )


def term_counts(documents: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Return each document's ascending ``term_indices`` and the matching ``term_counts``.

    The vocabulary, fitted or supplied, must have ``word`` and ``term_index`` columns. Unless it is
    very large, it is broadcast so that terms are counted without a shuffle.
    """
    terms = vocabulary.select("word", "term_index")
    if (
        terms.select(F.sum(F.octet_length("word"))).first()[0] or 0
    ) > MAX_SHARED_VOCABULARY_BYTES:
        return _count_terms_with_join(documents, key, terms)
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(terms.toArrow())

    @F.arrow_udf("term_indices array<int>, term_counts array<int>")
    def count_terms(words: pa.Array) -> pa.Array:
        positions = pc.index_in(words.flatten(), broadcast_terms.value["word"])
        doc_indices = as_numpy(
            words.value_parent_indices().filter(positions.is_valid())
        )
        term_indices = as_numpy(
            broadcast_terms.value["term_index"].take(positions.drop_null())
        )
        # Pack the document index into the high 32 bits so one sort orders and counts all pairs.
        pairs, counts = np.unique(doc_indices << 32 | term_indices, return_counts=True)
        offsets = np.searchsorted(pairs >> 32, np.arange(len(words) + 1))
        arrays = [
            pa.ListArray.from_arrays(offsets, x.astype(np.int32))
            for x in (pairs, counts)
        ]
        return pa.StructArray.from_arrays(arrays, ["term_indices", "term_counts"])

    return documents.select(key, count_terms("words").alias("terms")).select(
        key, "terms.*"
    )


def _count_terms_with_join(
    documents: DataFrame, key: str, terms: DataFrame
) -> DataFrame:
    term_count = F.struct("term_index", F.col("count").cast("int").alias("count"))
    matched_term_count = F.when(F.col("term_index").isNotNull(), term_count)
    return (
        documents.select(key, F.explode_outer("words").alias("word"))
        .join(lookup_side(terms), "word", "left")
        .groupBy(key, "term_index")
        .count()
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(matched_term_count)).alias("terms"))
        .selectExpr(
            key, "terms.term_index AS term_indices", "terms.count AS term_counts"
        )
    )


def compute_hashed_tf_idf(
    texts: DataFrame, key: str, text: str, buckets: int
) -> DataFrame:
    """Return one row per text and word with its hash ``bucket``, ``idf`` and ``tf_idf``.

    Words that hash to the same bucket share a weight. The IDF is ln((m + 1) / (d + 1)), where m is
    the number of texts and d is the bucket's document frequency.
    """

    def hash_to_bucket(word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(buckets))

    distinct_buckets = F.array_distinct(
        F.transform(lowercase_words(text), hash_to_bucket)
    )
    # Add a sentinel bucket to every text; its count is the total number of texts.
    with_sentinel = F.array_append(distinct_buckets, _NO_BUCKET)
    doc_frequencies, metrics = lookup_side_with_metrics(
        texts.select(F.explode(with_sentinel).alias("bucket"))
        .groupBy("bucket")
        .count(),
        texts=F.max("count"),
    )
    idf = F.ln(((metrics["texts"] or 0) + 1) / (F.col("count") + 1))
    term_frequency = F.sum("word_count").over(Window.partitionBy(key, "bucket"))
    return (
        texts.select(key, F.explode(lowercase_words(text)).alias("word"))
        .groupBy(key, "word")
        .agg(F.count("*").cast("int").alias("word_count"))
        .withColumn("bucket", hash_to_bucket(F.col("word")))
        .withColumn("frequency", term_frequency)
        .join(doc_frequencies, "bucket")
        .withColumns({"idf": idf, "tf_idf": idf * F.col("frequency")})
        .select(key, "word", "word_count", "bucket", "idf", "tf_idf")
    )
