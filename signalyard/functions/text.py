"""Tokenization expressions shared by the jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\s+"


def split_on_space(text: Column | str) -> Column:
    """Split on single spaces, keeping empty tokens. Null input returns null."""
    return F.split(text, " ")


def split_on_space_drop_trailing(text: Column) -> Column:
    """Split on single spaces and drop trailing empty tokens.

    An empty string yields one empty token, while a string of only spaces yields none.
    """
    trimmed = F.rtrim(text)
    only_spaces = (trimmed == "") & (text != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        split_on_space(trimmed)
    )


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split on a regex and drop empty tokens. Null input returns an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def lowercase_words(text: Column | str, separator: str = WHITESPACE_PATTERN) -> Column:
    """Lowercase the text and split it into non-empty tokens, by default on ASCII whitespace."""
    return split_non_empty(F.lower(text), separator)
