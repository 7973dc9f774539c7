"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(
    rows: DataFrame, /, *passthrough_cols: str, **exprs: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and evaluate each named expression exactly once per row.

    Predicate pushdown copies projected expressions into the filter, so parsing a column and then
    filtering on the result parses it several times. Filters on a generator's output cannot be
    pushed down, so the results are emitted through a single-element ``inline``.
    """
    results = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return rows.select(*passthrough_cols, results.alias("_results")).select(
        *passthrough_cols, F.inline(F.array("_results"))
    )
