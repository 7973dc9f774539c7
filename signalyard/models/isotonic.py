"""Least-squares isotonic regression, with distributed fitting and prediction.

The cumulative sum diagram plots the running label sum against the running row count. The fitted
values are the slopes of its lower convex hull, and each hull vertex starts a pool of feature values
with the same fitted value. A vertex of the global hull is also a vertex of its partition's hull,
over a slope range at least as wide. Each task therefore emits its local vertices as candidates, and
these are merged in slope bands of bounded size, even if nearly every value forms its own pool.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.blocks import as_numpy
from signalyard.operators.joins import lookup_side
from signalyard.operators.ordering import running_aggregates, running_sums
from signalyard.workspace import pin, materialize_with_metrics

VERTICES_PER_BAND = 500_000

_HULL_SCHEMA = "x double, rows double, labels double, slope_in double, slope_out double"


def _lower_convex_hull(points: pa.Table) -> pa.Table:
    """Return the lower convex hull's vertices with their incoming and outgoing edge slopes."""
    points = points.select(["x", "rows", "labels"])
    points = points.take(np.unique(as_numpy(points["rows"]), return_index=True)[1])
    row_counts, label_sums = (as_numpy(points[name]) for name in ("rows", "labels"))

    def slope_between(left: int, right: int) -> float:
        return (label_sums[right] - label_sums[left]) / (
            row_counts[right] - row_counts[left]
        )

    hull_indices, slopes = [0], [-math.inf]
    for i in range(1, len(row_counts)):
        while (slope := slope_between(hull_indices[-1], i)) < slopes[-1]:
            del hull_indices[-1], slopes[-1]
        hull_indices.append(i)
        slopes.append(slope)
    vertices = points.take(hull_indices).append_column("slope_in", [slopes])
    return vertices.append_column("slope_out", [[*slopes[1:], math.inf]])


def _find_pool_starts(
    diagram_df: DataFrame, end_point: dict[str, float], corners_per_band: int
) -> DataFrame:
    """Return the ``x`` of each vertex of the global hull.

    ``diagram_df`` holds the cumulative sums before each value, and ``end_point`` holds the totals.
    """

    def find_local_vertices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        end_table = pa.Table.from_pylist([end_point])
        tables = [pa.table(batch).cast(end_table.schema) for batch in batches]
        yield from _lower_convex_hull(
            pa.concat_tables([*tables, end_table])
        ).to_batches()

    candidates_df, metrics = materialize_with_metrics(
        diagram_df.mapInArrow(find_local_vertices, _HULL_SCHEMA), corners=F.count("*")
    )
    num_bands = math.ceil(metrics["corners"] / corners_per_band)
    probabilities = [band / num_bands for band in range(1, num_bands)]
    splits = (
        candidates_df.approxQuantile("slope_out", probabilities, 0.1 / num_bands)
        if probabilities
        else []
    )
    band_edges = np.unique([-math.inf, *splits, math.inf])

    @F.arrow_udf("array<bigint>")
    def find_overlapping_bands(slopes_in: pa.Array, slopes_out: pa.Array) -> pa.Array:
        first_bands = band_edges[1:-1].searchsorted(as_numpy(slopes_in), "left")
        last_bands = band_edges[1:-1].searchsorted(as_numpy(slopes_out), "right")
        return pa.array(map(np.arange, first_bands, last_bands + 1))

    def find_global_vertices(band: pa.Table) -> pa.Table:
        low, high = band_edges[band["band"][0].as_py() :][:2]
        hull = _lower_convex_hull(band)
        in_band = (as_numpy(hull["slope_in"]) <= high) & (
            as_numpy(hull["slope_out"]) >= low
        )
        return hull.filter(in_band).select(["x"])

    banded_df = candidates_df.withColumn(
        "band", F.explode(find_overlapping_bands("slope_in", "slope_out"))
    )
    return (
        banded_df.groupBy("band")
        .applyInArrow(find_global_vertices, "x double")
        .distinct()
    )


@dataclass(frozen=True)
class IsotonicCurve:
    """An isotonic model, stored as the fitted ``value`` at each pool's first and last ``x``."""

    knots: DataFrame

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        feature_col: str,
        label_col: str,
        corners_per_band: int = VERTICES_PER_BAND,
    ) -> Self:
        """Fit to finite features and labels, first aggregating rows with the same feature value."""
        aggregated_df = points.groupBy((F.col(feature_col) + 0.0).alias("x")).agg(
            F.count("*").cast("double").alias("own_rows"),
            F.sum(F.col(label_col).cast("double")).alias("own_labels"),
        )
        cumulative_df, totals = running_sums(
            aggregated_df, ["x"], rows="own_rows", labels="own_labels"
        )
        cumulative_df = pin(cumulative_df)
        diagram_df = cumulative_df.selectExpr(
            "x", "rows - own_rows AS rows", "labels - own_labels AS labels"
        )
        starts_df = _find_pool_starts(
            diagram_df, {"x": math.inf, **totals}, corners_per_band
        )
        marked_df = cumulative_df.join(
            lookup_side(starts_df.withColumn("start", F.col("x"))), "x", "left"
        )
        pools = running_aggregates(marked_df, ["x"], pool=(F.max, "start")).groupBy(
            "pool"
        )
        mean = F.sum("own_labels") / F.sum("own_rows")
        fitted_df = pools.agg(F.max("x").alias("last"), mean.alias("value"))
        return cls(
            fitted_df.selectExpr(
                "explode(array_distinct(array(pool, last))) AS x", "value"
            )
        )

    def save(self, path: str) -> None:
        """Write the knots as Parquet to a new directory."""
        self.knots.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved curve."""
        return cls(spark.read.parquet(path))

    def predict(self, points: DataFrame, feature_col: str) -> DataFrame:
        """Add ``prediction``, interpolated linearly between knots and clamped beyond the ends."""
        queries_df = points.select(
            (F.col(feature_col) + 0.0).alias("x"), F.lit(None).alias("value")
        )
        grid_df = (
            self.knots.union(queries_df).groupBy("x").agg(F.max("value").alias("value"))
        )
        grid_df = grid_df.withColumn(
            "knot", F.expr("if(value IS NULL, NULL, struct(x, value))")
        )
        grid_df = running_aggregates(grid_df, ["x"], low=(F.max, "knot"))
        grid_df = running_aggregates(grid_df, [F.desc("x")], high=(F.min, "knot"))
        interpolation_expr = "low.value + (high.value - low.value) * try_divide(x - low.x, high.x - low.x)"
        prediction_expr = (
            f"coalesce({interpolation_expr}, low.value, high.value) AS prediction"
        )
        predictions_df = grid_df.selectExpr("x AS _x", prediction_expr)
        return points.join(
            lookup_side(predictions_df), F.col(feature_col) == F.col("_x"), "left"
        ).drop("_x")
