"""Test sentence span deduplication against a sequential reference. All texts are synthetic."""

import random
import re

from signalyard.llm import queries
from signalyard.llm.repeated_spans import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from signalyard.sources.tables import load
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def reference_remove_repeated_spans(rows: list[tuple], rule: SpanRule) -> list[tuple]:
    seen_spans, cleaned_rows = set(), []
    for doc_id, text in sorted(rows):
        sentences = re.findall(r"(?s)(?=.).*?(?:[.!?]\s+|\n\s*|\Z)", text)
        stripped, removed_indices = [sentence.strip() for sentence in sentences], set()
        for start in range(len(stripped)):
            for end in range(
                start + 1, min(start + rule.max_sentences, len(stripped)) + 1
            ):
                required_chars = (
                    rule.long_chars if end - start < rule.sentences else rule.min_chars
                )
                if sum(map(len, span := tuple(stripped[start:end]))) >= required_chars:
                    removed_indices.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
                    break
        cleaned_rows.append(
            (
                doc_id,
                "".join(s for i, s in enumerate(sentences) if i not in removed_indices),
            )
        )
    return cleaned_rows


def test_sentence_splitting_is_lossless(spark):
    sentences = [
        "\n ",
        "Pi is 3.14. ",
        'He said "no!"  ',
        "Really?!\n\n",
        "no stop\n",
        "你好。",
        "end.",
    ]
    split_df = documents(spark, [(1, "".join(sentences))]).select(
        split_sentences("text")
    )
    assert split_df.first()[0] == sentences


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(7, 1)
    long_sentence = " ".join(generate_words(55, 2)) + "."
    short_texts = [generate_text(2, seed) for seed in range(10, 15)]
    rows = [
        (1, f"{short_texts[0]} {passage}\n{long_sentence} Yes. No. Yes."),
        (2, f"{short_texts[1]}\n{passage}  {short_texts[2]}"),
        (3, f"{long_sentence} {short_texts[3]} Yes. No. Yes."),
        (4, f"{short_texts[0]} {short_texts[4]}"),
    ]
    assert collect_rows(remove_repeated_spans(documents(spark, rows))) == [
        (*rows[0], ()),
        (2, f"{short_texts[1]}\n{short_texts[2]}", tuple(range(2, 9))),
        (3, f"{short_texts[3]} Yes. No. Yes.", (0,)),
        (*rows[3], ()),
    ]


def test_highly_repetitive_text_matches_reference(spark):
    rng = random.Random(1)
    sentence_pool = ["A. ", "Bb b!\n", "Cc cc cc? ", "Dddd dddd dddd dd.  ", "e\n"]
    rows = [
        (n, "".join(rng.choices(sentence_pool, k=rng.randrange(25)))) for n in range(60)
    ]
    rule = SpanRule(sentences=4, min_chars=25, long_chars=45, max_sentences=6)
    cleaned_df = remove_repeated_spans(documents(spark, rows), rule)
    assert collect_rows(
        cleaned_df.select("doc_id", "text")
    ) == reference_remove_repeated_spans(rows, rule)


def test_query_matches_reference(spark, tables):
    rows = collect_rows(load(spark, tables, "documents").select("doc_id", "text"))
    cleaned_df = queries.repeated_span_removal(spark, tables).select("doc_id", "text")
    assert collect_rows(cleaned_df) == reference_remove_repeated_spans(rows, SpanRule())


def test_handles_edge_cases(spark):
    text = generate_text(4, 1)
    other_text = generate_text(4, 2)
    long_text = generate_text(30_000, 3) + " " + "a.b" * 100_000 + ". "
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (4, other_text),
        (4, other_text),
        (5, long_text + text),
    ]
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows), "removed_sentences")
    )
    assert_conflicting_columns_preserved(cleaned_df)
    expected = [*rows[:3], (3, ""), *rows[4:6], (5, long_text)]
    assert collect_rows(cleaned_df.select("doc_id", "text")) == expected
    assert remove_repeated_spans(documents(spark, [])).collect() == []
