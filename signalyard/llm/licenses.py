"""Detect the licences declared in documents.

A single Aho-Corasick pass over each tokenised text finds all notice phrases and SPDX tags,
regardless of the number of phrases. The matches are combined into one licence expression per
document, which is then scored for risk. No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.license_expressions import (
    WEAK_COPYLEFT_RISK,
    family,
    extract_license_ids,
    evaluate_risk,
    to_postfix,
)
from signalyard.llm.rows import with_struct_fields
from signalyard.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    limit_arrow_batch_size,
    make_text_udf,
)

# Maps each licence notice phrase to its licence family.
LICENSE_NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "proprietary and confidential": "proprietary",
}
SPDX_TAG = "spdx license identifier"

_RESULT_SCHEMA = (
    "n_words bigint, findings array<struct<word: bigint, phrase: string, label: string>>, "
    "expression string, risk double"
)
_WORD_PATTERN = re.compile(rb"\S+")
_SPDX_EXPRESSION_PATTERN = re.compile(rb"[ \t]*:?([\w.+:() \t-]*)")
_LICENSE_CHOICE_PATTERN = re.compile(
    r"(?:(?:version|v?\d+) )*or (?:at your option )?(?:under )?(?:the )?(?:gnu )?"
)


class _PhraseMatch(NamedTuple):
    first: int
    end: int
    phrase: str
    label: str


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: ""}.items():
        words = phrase.encode().translate(ALPHANUMERIC_TRANSLATION).split()
        if not words:
            raise ValueError(f"the notice {phrase!r} has no words")
        automaton.add_word(_join_with_padding(words), (len(words), phrase, label))
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[_PhraseMatch]:
    padded_text = _join_with_padding(words)
    offset = 0
    end_word = 0
    for end_offset, (length, phrase, label) in automaton.iter(padded_text):
        end_word += padded_text.count(" ", offset, end_offset)
        offset = end_offset
        yield _PhraseMatch(end_word - length, end_word, phrase, label)


def _extract_spdx_expressions(
    text: bytes, normalized: bytes, tags: list[_PhraseMatch]
) -> Iterator[tuple[int, str]]:
    """Yield each SPDX tag's word offset and expression, using ``unknown`` if it is malformed."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(normalized)] if tags else []
    end_offsets = [spans[tag.first][0] for tag in tags[1:]] + [len(text)]
    for tag, end_offset in zip(tags, end_offsets):
        raw_expression = _SPDX_EXPRESSION_PATTERN.match(
            text, spans[tag.end - 1][1], end_offset
        )[1]
        expression = raw_expression.strip(b" \t-.").decode().lower()
        try:
            to_postfix(expression)
        except ValueError:
            expression = "unknown"
        yield tag.first, expression


def _build_notice_expressions(
    words: list[bytes], notices: list[_PhraseMatch]
) -> list[str]:
    """Build one expression per notice, or per group of consecutive notices joined by "or".

    Matches contained in a longer match, such as the GPL's name within the LGPL's, are ignored.
    """
    groups, prev_end = [], 0
    for notice in sorted(notices, key=lambda hit: (hit.first, -hit.end)):
        if notice.end > prev_end:
            if not (
                groups
                and _LICENSE_CHOICE_PATTERN.fullmatch(
                    _join_with_padding(words[prev_end : notice.first]), 1
                )
            ):
                groups.append([])
            groups[-1].append(notice.label)
            prev_end = notice.end
    return [" or ".join(dict.fromkeys(labels)) for labels in groups]


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    normalized = text.translate(ALPHANUMERIC_TRANSLATION)
    words = normalized.split()
    hits = list(_find_phrase_matches(automaton, words))
    if not hits:
        return len(words), [], None, 0.0
    notices = [hit for hit in hits if hit.phrase != SPDX_TAG]
    findings = {(hit.first, hit.phrase, hit.label) for hit in notices}
    terms = set(_build_notice_expressions(words, notices))
    for offset, term in _extract_spdx_expressions(
        text, normalized, [hit for hit in hits if hit.phrase == SPDX_TAG]
    ):
        findings.update(
            (offset, SPDX_TAG, family(license_id))
            for license_id in extract_license_ids(to_postfix(term))
        )
        terms.add(term)
    expression = " and ".join(
        f"({term})" if len(terms) > 1 and len(to_postfix(term)) > 1 else term
        for term in sorted(terms)
    )
    return (
        len(words),
        sorted(findings),
        expression,
        evaluate_risk(to_postfix(expression)),
    )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    max_risk: float = WEAK_COPYLEFT_RISK,
) -> DataFrame:
    """Scan the full ``text`` of each document and add columns describing its licences.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``n_words`` is the word count. ``findings`` lists every notice, including overlapping ones, and
    every licence family in an SPDX tag, by zero-based ``word`` offset. ``expression`` joins all of
    a document's terms with AND, ``risk`` scores it from 0 to 1, and ``allowed`` is true when the
    risk is at most ``max_risk``.

    Texts with no findings, including null and empty ones, get a null expression and risk 0. Unknown
    identifiers and malformed tags get the label ``unknown`` and risk 1. Rows are scanned
    independently, so duplicates are preserved and other columns do not affect the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scan_udf = make_text_udf(
        partial(_scan_text, _build_automaton(notices)), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, scan_udf("text")).withColumn(
        "allowed", F.col("risk") <= max_risk
    )
