"""Helpers for adding result columns to a DataFrame without temporary column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import lookup_side


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name.

    The struct passes through a generator so that downstream filters on a field cannot recompute it.
    """
    temp = unique_column_name(df, "_fields")
    packed = df.withColumn(temp, struct_col).withColumn(temp, F.explode(F.array(temp)))
    field_names = packed.schema[temp].dataType.names
    return packed.withColumns(
        {field: F.col(temp)[field] for field in field_names}
    ).drop(temp)


def document_key() -> Column:
    """Return a composite key of id and text hash that tolerates null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
    write_down: Callable[[DataFrame], DataFrame] = lookup_side,
) -> DataFrame:
    """Left-join the ``found`` column of ``results`` to the documents on the ``document`` key.

    ``build_fields`` receives the result (null if unmatched) and returns a struct of new columns.
    ``write_down`` materialises the results. The default also measures them and broadcasts them if
    they are small enough, which avoids shuffling the texts.
    """
    key = unique_column_name(docs, "_document")
    value = unique_column_name(docs, "_found")
    lookup = write_down(
        results.select(F.col("document").alias(key), F.col("found").alias(value))
    )
    joined = docs.join(lookup, document_key() == F.col(key), "left")
    return with_struct_fields(joined, build_fields(F.col(value))).drop(key, value)
