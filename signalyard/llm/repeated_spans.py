"""Deduplicate passages across a corpus using a sliding window of sentences.

Each span of consecutive sentences is hashed. Only hashes and positions are shuffled, and map-side
aggregation reduces each hash to its first position, so even a passage found in a third of all
documents does not become a hot key. A text is split again only if it has sentences to remove.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.rows import document_key, join_document_results
from signalyard.operators.projection import evaluate_once
from signalyard.workspace import pin, drop_materialized

# A sentence ends at a line break, a full-width terminator, or a terminator followed by whitespace.
# It includes its trailing whitespace, so concatenating the sentences reproduces the text exactly.
_CLOSING_PUNCTUATION = "[\"')\\]”’»」]*+"
_SENTENCE_PATTERN = rf"(?!\z)(?:[^.!?。！？\n]++|[.!?](?!{_CLOSING_PUNCTUATION}\s))*+(?:[.!?。！？]{_CLOSING_PUNCTUATION})?+\s*+"
_WHITESPACE_CHARS = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class SpanRule:
    """Size limits for the span that starts at each sentence.

    A span has ``sentences`` sentences, or fewer if it reaches ``long_chars`` characters first, so
    passages of one or two long sentences are also detected. A span under ``min_chars`` could repeat
    by chance, so it is extended up to ``max_sentences`` and discarded if still too short.
    """

    sentences: int = 3
    min_chars: int = 100
    long_chars: int = 200
    max_sentences: int = 24

    def __post_init__(self) -> None:
        if not 1 <= self.sentences <= self.max_sentences:
            raise ValueError("a span needs from one to max_sentences sentences")


def split_sentences(text: Column | str) -> Column:
    """Split text into sentences, keeping trailing whitespace; return null for null input."""
    return F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)


def _hash_and_length(sentence: Column) -> Column:
    return F.struct(
        F.xxhash64(sentence).alias("hash"), F.length(sentence).alias("chars")
    )


def _span_length(char_counts: Column, start: Column, rule: SpanRule) -> Column:
    """Return the sentence count of the span at ``start``, or null if no valid span starts there."""
    total_chars, candidates = F.lit(0), []
    for length in range(1, rule.max_sentences + 1):
        total_chars = total_chars + F.get(char_counts, start + (length - 1))
        required_chars = rule.long_chars if length < rule.sentences else rule.min_chars
        candidates.append(F.when(total_chars >= required_chars, length))
    return F.coalesce(*candidates)


def _extract_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each span's ``document``, ``first`` sentence index, ``length`` and 96-bit hash."""
    trimmed = F.transform(
        split_sentences("text"), lambda s: F.btrim(s, F.lit(_WHITESPACE_CHARS))
    )
    hashed = evaluate_once(
        docs, document=document_key(), parts=F.transform(trimmed, _hash_and_length)
    )
    sentence_arrays = evaluate_once(
        hashed, "document", hashes=F.col("parts.hash"), chars=F.col("parts.chars")
    )

    def build_span(length: Column, start: Column) -> Column:
        first_hash = F.hash(F.col("hashes")[start])
        span_hash = F.xxhash64(F.slice("hashes", start + 1, length))
        fields = {
            "first": start,
            "length": length,
            "opening": first_hash,
            "run": span_hash,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    lengths = F.transform(
        "chars", lambda _, start: _span_length(F.col("chars"), start, rule)
    )
    spans = sentence_arrays.select(
        "document", F.inline(F.transform(lengths, build_span))
    )
    return spans.where("length IS NOT NULL")


def _collect_covered_sentences() -> Column:
    """Aggregate spans into covered sentence indices, shuffling each span as one packed bigint."""

    def unpack_span(span: Column) -> Column:
        start = F.shiftright(span, 32).cast("int")
        return F.sequence(start, start + (span % 2**32).cast("int") - 1)

    packed = F.collect_list(
        F.shiftleft(F.col("first").cast("bigint"), 32) + F.col("length")
    )
    return F.sort_array(F.array_distinct(F.flatten(F.transform(packed, unpack_span))))


def _remove_sentences(removed: Column) -> Column:
    def join_remaining(sentences: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(sentences) - 1), removed
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: sentences[index]), ""
        )

    # Wrap in a single-element array so the split runs once, not once per retained sentence.
    cleaned_text = F.transform(F.array(split_sentences("text")), join_remaining)[0]
    return F.struct(
        F.when(removed.isNull(), F.col("text")).otherwise(cleaned_text).alias("text"),
        F.nvl(removed, F.array()).alias("removed_sentences"),
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences covered by duplicate spans from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by position in the document. Sentence comparison
    ignores surrounding whitespace. ``removed_sentences`` lists the zero-based indices of removed
    sentences; the rest of the text is unchanged.

    Every row is returned, and fully duplicated documents get empty text. Null and empty texts are
    unchanged. Null ids sort first, and different texts with the same id are ordered by hash. Rows
    with the same id and text are treated as one document and all get the same result.
    """
    spans = pin(_extract_spans(docs, rule))
    position = F.struct("document", "first")
    first_occurrences = spans.groupBy("opening", "run").agg(
        F.min(position).alias("origin"), F.count("*").alias("places")
    )
    # Duplicates grow with the corpus, so neither they nor the removals are broadcast candidates.
    repeated = pin(first_occurrences.where("places > 1").drop("places"))
    duplicates = spans.join(repeated, ["opening", "run"]).where(
        position != F.col("origin")
    )
    removals = duplicates.groupBy("document").agg(
        _collect_covered_sentences().alias("found")
    )
    cleaned = join_document_results(docs, removals, _remove_sentences, write_down=pin)
    drop_materialized(spans, repeated)
    return cleaned
