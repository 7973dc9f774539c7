"""Detect mentions of people, addresses, accounts and secrets in text.

Regex quantifiers are bounded, so matching time is linear in the text length.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.pii.lexicon import (
    GIVEN_NAMES,
    INTRODUCTIONS,
    STREET_PARTICLES,
    STREET_WORDS,
    TITLES,
)

# Entity kinds in which spaces, dashes and brackets are only formatting.
NUMERIC_KINDS = ("iban", "card", "ssn", "phone")

# Uncased letters count as word boundaries, because uncased scripts often omit spaces.
_START = r"(?<![\p{LC}\p{N}])"
_END = r"(?![\p{LC}\p{N}])"
# Mentions never start with whitespace or a whole lowercase word, unless the word labels a secret.
# This rejects most positions in prose early, without trying every entity pattern.
_NOT_PLAIN_WORD = r"(?!\s|\p{Ll}++(?: [^ :=]|[,\n]|\.\s))"
_EMAIL_LOCAL_PART = (
    r"(?:[\p{LC}\p{N}][\p{LC}\p{M}\p{N}._%+-]{0,63}+|[\p{Lo}\p{M}]{1,16}+)"
)
_NOT_A_DECIMAL = r"(?<!\d\.)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_CHAR = r"""[^\s"',;]"""
_NAME_WORD = r"(?:O'|Mc)?\p{Lu}\p{Ll}{1,30}+"
# Exclude years to avoid false positives such as "the 1929 Wall Street crash".
_HOUSE_NUMBER = r"(?=[1-9])(?!(?:1[89]|20)\d\d(?!\d))\d{1,5}+"
_STREET_NAME = rf"(?:(?:{STREET_PARTICLES}) )?{_NAME_WORD}(?:[ -]{_NAME_WORD})?"


class _EntityPattern(NamedTuple):
    """An entity format: a non-sensitive prefix to preserve (``lead``), then the value to replace."""

    kind: str
    lead: str
    value: str


_ENTITY_PATTERNS = (
    _EntityPattern(
        "email",
        "",
        _EMAIL_LOCAL_PART + r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{LC}{2,24}+",
    ),
    _EntityPattern(
        "secret",
        r"""(?i:password|passwd|secret|token|(?:api|access)[_-]?key)["']? {0,4}[:=] {0,4}["']?""",
        rf"(?={_SECRET_CHAR}{{0,4096}}?\d|{_SECRET_CHAR}{{16}}){_SECRET_CHAR}{{5,4096}}[\p{{L}}\p{{N}}]",
    ),
    _EntityPattern("secret", "AKIA|ASIA", "[A-Z0-9]{16}"),
    _EntityPattern(
        "secret", "gh[pousr]_|xox[abprs]-|[sr]k_live_|sk-|AIza", r"[\w-]{20,4096}+"
    ),
    _EntityPattern(
        "secret", "(?:Bearer )?eyJ", r"[\w-]{8,4096}+(?:\.[\w-]{8,4096}+){2}"
    ),
    _EntityPattern("secret", "Bearer ", r"[\w.~+/-]{19,4096}\w"),
    _EntityPattern(
        "secret",
        r"PRIVATE KEY-----\r?\n",
        r"\p{Alnum}[\p{Alnum}+/\r\n]{40,8192}\p{Alnum}",
    ),
    _EntityPattern(
        "iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?"
    ),
    _EntityPattern("card", "", _NOT_A_DECIMAL + r"\d{4}(?:[ -]?\d{4}){3}"),
    _EntityPattern("card", "", _NOT_A_DECIMAL + r"3\d{3}[ -]?\d{6}[ -]?\d{5}"),
    _EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    _EntityPattern("ipv4", "", rf"{_NOT_A_DECIMAL}{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    _EntityPattern("ipv6", "", rf"{_HEXTET}(?::{_HEXTET}){{7}}"),
    _EntityPattern(
        "ipv6",
        "",
        rf"[2-9fF]\p{{XDigit}}{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
    ),
    _EntityPattern("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    _EntityPattern(
        "phone", r"(?:\+\d{1,3}[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    _EntityPattern(
        "phone",
        r"\+\d{1,3}[ -]",
        r"(?=(?:[ -]?\d){7})\d{1,12}(?:[ -]\d{2,8}){0,4}(?!\.\d)",
    ),
    _EntityPattern("phone", r"\+(?:[17]|\d\d)", r"\d{8,12}"),
    _EntityPattern(
        "street",
        "",
        rf"{_HOUSE_NUMBER}(?: {_NAME_WORD}){{1,3}}? (?:{STREET_WORDS['english']})",
    ),
    _EntityPattern(
        "street",
        "",
        rf"{_NAME_WORD}(?= \d)(?<={STREET_WORDS['german']}) {_HOUSE_NUMBER}",
    ),
    _EntityPattern(
        "street", "", rf"{_HOUSE_NUMBER},? (?:{STREET_WORDS['french']}) {_STREET_NAME}"
    ),
    _EntityPattern(
        "street", "", rf"(?:{STREET_WORDS['spanish']}) {_STREET_NAME},? {_HOUSE_NUMBER}"
    ),
)

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_NAME_CUE = rf"(?:{TITLES.replace(' ', '|')})\.? |(?:{'|'.join(INTRODUCTIONS)}) "
_KNOWN_NAME_AHEAD = (
    rf"(?={_NAME_WORD} \p{{Lu}})(?=(?:{'|'.join(map(str.title, _ALL_GIVEN_NAMES))}) )"
)
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_NAME_CUE}){{1,3}}+|{_KNOWN_NAME_AHEAD})"
    rf"({_NAME_WORD}(?:(?: \p{{Lu}}\.)?[ -]{_NAME_WORD}){{0,2}}){_END}"
)


def mention_pattern(text: Column) -> Column:
    """Build a per-document regex that matches the mentions in ``text``.

    Names are detected after a title or introduction, or as a known given name followed by
    capitalized words. Each token of a detected name then matches anywhere in the text, even alone.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME), 1), " ")
    name_tokens = F.array_distinct(F.regexp_extract_all(names, F.lit(_NAME_WORD), 0))
    entity_regex = "|".join(
        f"(?:{pattern.lead})(?:{pattern.value})" for pattern in _ENTITY_PATTERNS
    )
    name_regex = F.concat_ws("|", F.lit("(?!)"), name_tokens)
    regex_prefix = rf"{_START}{_NOT_PLAIN_WORD}(?:{entity_regex}|(?=\p{{Lu}})(?:"
    return F.concat(F.lit(regex_prefix), name_regex, F.lit(f")){_END}"))


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, prefix (``lead``) and raw value (``written``)."""

    def make_struct(kind: Column, prefix: Column, raw_value: Column) -> Column:
        return F.struct(
            kind.alias("kind"), prefix.alias("lead"), raw_value.alias("written")
        )

    def try_parse(pattern: _EntityPattern) -> Column:
        anchored_regex = rf"\A({pattern.lead})({pattern.value})\z"
        prefix, raw_value = (
            F.regexp_extract(mention, anchored_regex, group) for group in (1, 2)
        )
        return F.when(
            mention.rlike(anchored_regex),
            make_struct(F.lit(pattern.kind), prefix, raw_value),
        )

    name_kind = F.when(F.lower(mention).isin(_ALL_GIVEN_NAMES), "given_name").otherwise(
        "name"
    )
    return F.coalesce(
        *map(try_parse, _ENTITY_PATTERNS), make_struct(name_kind, F.lit(""), mention)
    )


def normalize_entity(kind: Column, raw_value: Column) -> Column:
    """Normalize a value: strip formatting from numeric kinds and lowercase others, except secrets."""
    return (
        F.when(kind.isin(*NUMERIC_KINDS), F.regexp_replace(raw_value, r"[^A-Z\d]", ""))
        .when(kind == "secret", raw_value)
        .otherwise(F.lower(raw_value))
    )
