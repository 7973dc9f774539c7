"""Arithmetic on ``array<double>`` columns without nulls.

Short vectors are written out term by term, which Spark compiles; higher-order functions, which it
interprets, take over where the generated code would grow too long.
"""

import math
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_UNROLLED_TERMS = 32


def _double_literal_sql(value: float) -> str:
    return f"double('{float(value)!r}')"


def _array_literal_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(map(_double_literal_sql, values))})"


def _sum_of_terms(column: str, constants: Sequence[float], template: str) -> Column:
    if len(constants) <= MAX_UNROLLED_TERMS:
        # Non-nullable elements halve the generated code, which keeps it under the JVM's
        # compilation size limit.
        elements = (
            f"coalesce({column}[{i}], {_double_literal_sql(math.nan)})"
            for i in range(len(constants))
        )
        terms = (
            template.format(x=x, c=_double_literal_sql(c))
            for x, c in zip(elements, constants)
        )
        return F.expr(" + ".join(terms))
    pairwise = f"zip_with({column}, {_array_literal_sql(constants)}, (x, c) -> {template.format(x='x', c='c')})"
    return F.expr(f"aggregate({pairwise}, 0d, (total, term) -> total + term)")


def dot(column: str, weights: Sequence[float]) -> Column:
    """Return the dot product of a vector column and fixed weights."""
    return _sum_of_terms(column, weights, "{x} * {c}")


def squared_distance(column: str, centre: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from a vector column to a fixed point."""
    return _sum_of_terms(column, centre, "power({x} - {c}, 2)")


def nearest_centre(column: str, centres: Sequence[Sequence[float]]) -> Column:
    """Return the nearest centre as a struct of ``squared_distance`` and ``cluster``.

    Ties go to the lowest cluster index.
    """
    return F.array_min(
        F.array(
            *(
                F.struct(
                    squared_distance(column, centre).alias("squared_distance"),
                    F.lit(index).alias("cluster"),
                )
                for index, centre in enumerate(centres)
            )
        )
    )


def matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    """Build an array-of-arrays literal from a small matrix."""
    return F.expr(f"array({', '.join(map(_array_literal_sql, rows))})")


def argmax(vector: Column | str) -> Column:
    """Return the 0-based index of the first maximum element."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def all_finite(vector: Column | str) -> Column:
    """Check that an array is non-empty and has no nulls, NaNs or infinities. Never returns null."""
    # array_contains returns null, not false, when there is no match and any element is null.
    no_nan_or_null = ~F.array_contains(vector, float("nan"))
    is_bounded = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return F.coalesce(no_nan_or_null & is_bounded, F.lit(False))


def normalize_negative_zeros(vector: Column | str) -> Column:
    """Replace -0.0 with 0.0 so that Spark ML does not treat it as a separate category."""
    return F.transform(vector, lambda element: element + 0.0)


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build an ML sparse vector in the JVM from ascending 0-based indices and their values."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
