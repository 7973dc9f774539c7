"""Column statistics.

For sparse points, only non-zero entries are read; implicit zeros are accounted for by their count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import is_finite, safe_divide
from signalyard.operators.joins import lookup_side_with_metrics
from signalyard.sources.libsvm import SparsePoints
from signalyard.workspace import pin


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation and range of each column's finite values."""
    numeric = df.select(*(F.col(name).cast("double") for name in columns))
    unpivoted = numeric.unpivot([], list(columns), "column_name", "value")
    value = F.when(is_finite("value"), F.col("value"))
    return unpivoted.groupBy("column_name").agg(
        F.count(value).alias("row_count"),
        F.avg(value).alias("mean"),
        F.stddev(value).alias("deviation"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )


def _moments(
    points: SparsePoints, entries: DataFrame, columns: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute mean, sample variance and range per column, including implicit zeros."""
    nonzero_stats = entries.groupBy("column_index").agg(
        F.count("*").alias("nonzeros"),
        F.avg("entry").alias("set_mean"),
        F.var_pop("entry").alias("set_variance"),
        F.min("entry").alias("minimum"),
        F.max("entry").alias("maximum"),
        *extra_aggs,
    )
    n_rows = F.lit(points.count)
    nnz = F.col("nonzeros")
    nonzero_mean = F.col("set_mean")
    zero = F.when(nnz < n_rows, 0.0)
    sum_sq = nnz * (
        F.col("set_variance") + nonzero_mean * nonzero_mean * (n_rows - nnz) / n_rows
    )
    has_variance = F.col("maximum") > F.col("minimum")
    return (
        columns.join(nonzero_stats, "column_index", "left")
        .fillna(0, subset=["nonzeros", "set_mean"])
        .withColumns(
            {
                "minimum": F.least("minimum", zero),
                "maximum": F.greatest("maximum", zero),
            }
        )
        .withColumns(
            {
                "row_count": n_rows.cast("bigint"),
                "mean": F.try_divide(nonzero_mean * nnz, n_rows),
                "variance": F.when(has_variance, sum_sq / (n_rows - 1)).otherwise(0.0),
            }
        )
    )


def column_summary(points: SparsePoints) -> DataFrame:
    """Compute count, mean, variance, range and non-zero count per column; index 0 is the label."""
    labels = points.rows.selectExpr("label", "0 AS column_index", "label AS entry")
    entries = points.entries().unionByName(labels.where("entry != 0"))
    return _moments(points, entries, points.all_columns(first=0)).select(
        "column_index",
        "row_count",
        "mean",
        "variance",
        "minimum",
        "maximum",
        "nonzeros",
    )


def label_correlations(points: SparsePoints) -> DataFrame:
    """Compute each column's Pearson ``correlation`` with the label; null if either is constant."""
    stddev = F.when(F.max("label") > F.min("label"), F.stddev("label"))
    label_mean, label_stddev = map(
        F.lit, points.rows.select(F.avg("label"), stddev).first()
    )
    products = F.sum(F.col("entry") * (F.col("label") - label_mean)).alias("products")
    denominator = F.sqrt("variance") * label_stddev * (points.count - 1)
    correlation = F.greatest(
        F.least(F.col("products") / denominator, F.lit(1.0)), F.lit(-1.0)
    )
    return _moments(points, points.entries(), points.all_columns(), products).select(
        "column_index", F.when(denominator > 0, correlation).alias("correlation")
    )


def chi_square(points: SparsePoints) -> DataFrame:
    """Run Pearson's chi-square test of each column against the label.

    Returns ``statistic`` and ``degrees_of_freedom`` without materialising full contingency tables.
    With N points, a table row with total r contributes (N * sum(O^2 / label count) - r^2) / r,
    summed over non-empty cells only. The row for zeros is derived from the others: its residuals
    are the negated sum of the residuals of all non-zero values.
    """
    label_counts, metrics = lookup_side_with_metrics(
        points.rows.groupBy("label").agg(F.count("*").alias("label_rows")),
        labels=F.count("*"),
    )
    counts = points.entries().groupBy("column_index", "entry", "label").count()
    cells = pin(counts.join(label_counts, "label"))
    row_total = F.sum("count").cast("double")
    numerator = (
        points.count * F.expr("sum(count / label_rows * count)") - row_total * row_total
    )

    nonzero_terms = (
        cells.groupBy("column_index", "entry")
        .agg((numerator / row_total).alias("part"))
        .groupBy("column_index")
        .agg(F.count("*").alias("set_values"), F.sum("part").alias("set_part"))
    )
    zero_terms = (
        cells.groupBy("column_index", "label", "label_rows")
        .agg(F.sum("count").alias("count"))
        .groupBy("column_index")
        .agg(
            (row_total < points.count).cast("int").alias("zero_values"),
            safe_divide(numerator, points.count - row_total).alias("zero_part"),
        )
    )
    dof = F.expr("coalesce(set_values + zero_values - 1, 0)") * (metrics["labels"] - 1)
    statistic = F.when(dof > 0, F.expr("greatest(set_part + zero_part, 0D)")).otherwise(
        0.0
    )
    return (
        points.all_columns()
        .join(nonzero_terms.join(zero_terms, "column_index"), "column_index", "left")
        .select(
            "column_index",
            statistic.alias("statistic"),
            dof.alias("degrees_of_freedom"),
        )
    )


def select_top_features(statistics: DataFrame, k: int) -> list[int]:
    """Return the top ``k`` column indices by rounded statistic, breaking ties by index."""
    ranked = statistics.orderBy(F.round("statistic", 8).desc(), "column_index")
    return sorted(row["column_index"] for row in ranked.take(k))


def project_features(points: SparsePoints, columns: list[int]) -> DataFrame:
    """Return ``point_id``, ``label`` and a dense ``features`` array of the given columns."""
    by_index = F.map_from_arrays("indices", "entries")
    values = [
        F.coalesce(F.try_element_at(by_index, F.lit(index)), F.lit(0.0))
        for index in columns
    ]
    features = F.array(*values).cast("array<double>")
    return points.rows.select("point_id", "label", features.alias("features"))
