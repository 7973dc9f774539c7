"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

1. Use the items' word n-grams as seeds and build a bounded-size bit filter from them. Scan the
   corpus, keeping only the n-grams that pass the filter.
2. Count those hits across the corpus and join them to the items. Group nearby hits for the same
   item into a passage. One rare seed makes the passage a candidate. A frequent seed is boilerplate
   unless the item itself is widely duplicated, so two distinct frequent seeds are required.
3. Align each candidate passage with its item at word level.

Neither the benchmark nor the hits need to fit on one node, and step 2 does not shuffle the texts.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from signalyard.llm.alignment import MATCH_SCORE, align
from signalyard.llm.rows import document_key, with_struct_fields, join_document_results
from signalyard.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    distinct,
    limit_arrow_batch_size,
    ngram_hashes,
    make_text_udf,
    iter_utf8_texts,
    word_hashes,
)
from signalyard.operators.blocks import as_numpy
from signalyard.operators.joins import lookup_side, reshuffle_for_skew_join
from signalyard.workspace import pin, materialize_with_metrics, drop_materialized

MAX_FILTER_BITS = 2**28

_FILTER_BITS_PER_SEED = 1024
_LEAKS = (
    "array<struct<item_id: bigint, score: double, first_word: int, last_word: int>>"
)

# Non-ASCII whitespace and punctuation; kana and CJK ideographs, each tokenised as one word.
_WIDE_PUNCTUATION = re.compile(
    r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]"
)
_UNSPACED_LETTER = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for selecting candidate passages and confirming matches.

    A seed of ``seed_words`` words is rare if it occurs at most ``rare_count`` times in the corpus,
    or at most ``rare_share`` times per document on average. An n-gram shared by more than
    ``template_items`` items is treated as template text and not used as a seed, except for items
    whose n-grams are mostly shared just as widely.

    A match must score at least as high as a verbatim copy of ``min_share`` of the item, and of
    ``min_words`` words (or the whole item, if shorter). The requirement is capped at
    ``enough_words`` words.
    """

    seed_words: int = 4
    rare_count: int = 20
    rare_share: float = 1e-4
    template_items: int = 8
    min_share: float = 0.5
    min_words: int = 10
    enough_words: int = 50

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score to match an item of ``item_length`` words."""
        required_words = max(
            self.min_share * item_length, min(self.min_words, item_length)
        )
        return MATCH_SCORE * min(required_words, self.enough_words)


def _hash_words(text: bytes) -> np.ndarray:
    """Tokenise the text and hash each word, ignoring case and punctuation."""
    if not text.isascii():
        normalized = _WIDE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        )
        text = _UNSPACED_LETTER.sub(r" \g<0> ", normalized).encode()
    return word_hashes(text.translate(ALPHANUMERIC_TRANSLATION).split())


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Deduplicate items by ``words``, with their ``grams``, lowest id and hash key ``item``."""

    def hash_item(text: bytes) -> tuple:
        words = _hash_words(text)
        return words.view(np.int64), distinct(
            ngram_hashes(words, rule.seed_words)
        ).view(np.int64)

    hash_udf = make_text_udf(hash_item, "words array<bigint>, grams array<bigint>")
    return (
        with_struct_fields(benchmark.select("item_id", "text"), hash_udf("text"))
        .groupBy("words", "grams")
        .agg(F.min("item_id").cast("bigint").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )


def _extract_seed_ngrams(items: DataFrame, rule: ContaminationConfig) -> DataFrame:
    """Return one row per ``item`` and seed ``gram``; ``only`` flags items with a single seed."""
    ngrams = items.select(
        "item", F.size("words").alias("length"), F.explode("grams").alias("gram")
    )
    items_per_ngram = reshuffle_for_skew_join(
        ngrams.groupBy("gram").agg(F.count("*").alias("items"))
    )
    item_window = Window.partitionBy("item")
    return (
        ngrams.join(items_per_ngram, "gram")
        .withColumn("usual", F.percentile("items", 0.5).over(item_window))
        .where(F.col("items") <= F.greatest("usual", F.lit(rule.template_items)))
        .select(
            "item",
            "length",
            "gram",
            (F.count("*").over(item_window) == 1).alias("only"),
        )
    )


def _build_bit_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a bitset of power-of-two size, indexed by the high bits of each seed hash."""
    target_bits = min(max(seed_count, 1) * _FILTER_BITS_PER_SEED, MAX_FILTER_BITS)
    index_bits = (target_bits - 1).bit_length()
    slots = seeds.select(F.shiftrightunsigned("gram", 64 - index_bits).alias("slot"))
    nonzero_words = slots.groupBy(F.expr("slot DIV 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    )
    table = nonzero_words.toArrow()
    bitset = np.zeros(2**index_bits // 64, "<i8")
    bitset[as_numpy(table["word"])] = as_numpy(table["bits"])
    return bitset.view(np.uint8)


def _find_seed_hits(
    docs: DataFrame, bit_filter: np.ndarray, rule: ContaminationConfig
) -> DataFrame:
    """Return the ``document``, ``word`` offset and ``gram`` of each n-gram that passes the filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bit_filter)
    shift = 64 - (len(bit_filter) * 8 - 1).bit_length()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hit_offsets, hit_ngrams = [], []
            for text in iter_utf8_texts(batch["text"]):
                ngrams = ngram_hashes(_hash_words(text), rule.seed_words)
                slots = (ngrams >> shift).view(np.int64)
                hit_offsets.append(
                    np.flatnonzero(
                        broadcast_filter.value[slots >> 3] >> (slots & 7) & 1
                    )
                )
                hit_ngrams.append(ngrams[hit_offsets[-1]].view(np.int64))
            rows = np.repeat(
                np.arange(len(batch)), [len(offsets) for offsets in hit_offsets]
            )
            columns = [
                batch["document"].take(rows),
                np.concatenate(hit_offsets),
                np.concatenate(hit_ngrams),
            ]
            yield pa.record_batch(columns, ["document", "word", "gram"])

    keyed_docs = docs.select(document_key().alias("document"), "text")
    schema = keyed_docs.selectExpr("document", "0L AS word", "0L AS gram").schema
    return keyed_docs.mapInArrow(scan_batches, schema)


def _find_candidate_passages(
    hits: DataFrame, seeds: DataFrame, rare_count: float
) -> DataFrame:
    """Return the candidate word ranges [start, end) for each ``document`` and ``item``."""
    ngram_rarity = hits.groupBy("gram").agg((F.count("*") <= rare_count).alias("rare"))
    item_hits = hits.join(lookup_side(seeds.join(ngram_rarity, "gram")), "gram")
    hit_window = Window.partitionBy("document", "item").orderBy("word")
    is_new_passage = F.col("word") - F.lag("word").over(hit_window) > F.col("length")
    return (
        item_hits.repartition("document")
        .withColumn("passage", F.count_if(is_new_passage).over(hit_window))
        .groupBy("document", "item", "passage")
        .agg(
            F.expr("greatest(min(word - length), 0) AS start"),
            F.expr("max(word + 2 * length) AS end"),
            F.expr("bool_or(rare OR only) OR min(gram) != max(gram) AS promising"),
        )
        .where("promising")
    )


def _align_passages(passages: Column, rule: ContaminationConfig) -> Column:
    """Align each document's candidate passages. Texts with no candidates stay in the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS))

    def iter_leaks(text: bytes, candidates: list[dict]) -> Iterator[tuple]:
        words = _hash_words(text).view(np.int64)
        for passage in candidates:
            item_words = passage["words"]
            offset = passage["start"]
            score, start, end = align(item_words, words[offset : passage["end"]])
            if score >= rule.needed_score(len(item_words)):
                normalized_score = score / (MATCH_SCORE * len(item_words))
                yield passage[
                    "item_id"
                ], normalized_score, offset + start, offset + end - 1

    @F.arrow_udf(_LEAKS)
    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        leaks = [
            (
                list(dict.fromkeys(iter_leaks(text, doc_passages.as_py())))
                if doc_passages.is_valid
                else []
            )
            for text, doc_passages in zip(iter_utf8_texts(texts), candidates)
        ]
        return pa.array(leaks, arrow_type)

    return verify_candidates(F.when(passages.isNotNull(), F.col("text")), passages)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find ``benchmark`` items in each document, adding ``leaks`` and ``contaminated`` columns.

    Each leak has an ``item_id``, zero-based ``first_word`` and ``last_word`` offsets, and a
    ``score`` that is 1 for a complete, exact match. Case and punctuation are ignored. If copies of
    an item are nearly adjacent, only the best is reported, with ties going to the first.

    Items with the same words are deduplicated to the lowest id. Items shorter than a seed,
    including null and empty ones, are never reported because a match could be coincidental. Null
    and empty texts are not contaminated. Every input row is returned; null ids are allowed, and
    duplicate rows get identical results.
    """
    limit_arrow_batch_size(docs.sparkSession)
    items = pin(_prepare_benchmark_items(benchmark, rule))
    seeds, metrics = materialize_with_metrics(
        _extract_seed_ngrams(items, rule), seeds=F.count("*")
    )
    hits = pin(_find_seed_hits(docs, _build_bit_filter(seeds, metrics["seeds"]), rule))
    passages = _find_candidate_passages(
        hits, seeds, max(rule.rare_count, rule.rare_share * docs.count())
    )
    passages_with_items = passages.join(lookup_side(items.drop("grams")), "item")
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("start", "end", "item_id", "words"))
    )
    candidates = passages_with_items.groupBy("document").agg(
        sorted_passages.alias("found")
    )
    result = join_document_results(
        docs,
        candidates,
        lambda col: F.struct(_align_passages(col, rule).alias("leaks")),
    )
    drop_materialized(items, seeds, hits)
    return result.withColumn("contaminated", F.size("leaks") > 0)
