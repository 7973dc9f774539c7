"""Synthetic text and document DataFrames for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.local import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = (
    "_fields",
    "_FOUND",
    "_document",
    "_identity",
    "_source",
    "_rank",
    "document",
    "found",
    "row",
    "count",
    "key",
    "size",
    "bucket",
    "component",
    "first",
    "gram",
    "kind",
    "piece",
    "a.b",
    "x y",
)


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words, varied enough that different seeds share no phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bdfgklmnprstaeiou", k=7)) for _ in range(count)]


def generate_text(num_sentences: int, seed: int) -> str:
    """Generate random text made of eight-word sentences."""
    words = generate_words(8 * num_sentences, seed)
    return " ".join(" ".join(words[i : i + 8]) + "." for i in range(0, len(words), 8))


def replace_words(words: list[str], positions: list[int], seed: int) -> list[str]:
    """Return a copy of ``words`` with random replacements at the given positions."""
    replacements = dict(zip(positions, generate_words(len(positions), seed)))
    return [replacements.get(position, word) for position, word in enumerate(words)]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate and output columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    """Assert that column names are unique and all ``CONFLICTING_COLUMNS`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    assert {tuple(row) for row in rows} == {("mine",) * len(CONFLICTING_COLUMNS)}
