"""Range lookups using a bucketed equi-join instead of a nested loop join."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.joins import lookup_side, lookup_side_with_metrics
from signalyard.operators.keyed import latest_per_key

_BOUND_COLUMNS = ("_bucket", "_low", "_high")


@dataclass(frozen=True)
class RangeIndex:
    """Ranges split into disjoint segments, each within one bucket of ``2 ** bucket_bits`` values.

    Where ranges overlap, the one with the highest start takes precedence. Each value therefore
    matches at most one segment, and a lookup never drops or duplicates rows.
    """

    pieces: DataFrame
    bucket_bits: int

    @classmethod
    def build(
        cls,
        ranges: DataFrame,
        start_col: str,
        end_col: str,
        domain: tuple[int, int],
        bucket_bits: int,
    ) -> "RangeIndex":
        """Index the inclusive ranges for values in ``domain``; other columns are the payload."""
        payload_cols = [
            name for name in ranges.columns if name not in (start_col, end_col)
        ]
        segments = _split_ranges_by_bucket(
            ranges, start_col, end_col, domain, bucket_bits, payload_cols
        )
        next_low = F.lead("_low").over(Window.partitionBy("_bucket").orderBy("_low"))
        lookup_df, metrics = lookup_side_with_metrics(
            segments.withColumn("_overlaps", next_low <= F.col("_high")).drop("_start"),
            overlaps=F.bool_or("_overlaps"),
        )
        if metrics["overlaps"]:
            lookup_df = lookup_side(_resolve_overlaps(segments, payload_cols))
        return cls(lookup_df.select(*_BOUND_COLUMNS, *payload_cols), bucket_bits)

    def attach(self, df: DataFrame, value_col: str) -> DataFrame:
        """Left join the payload of the range containing each value; unmatched rows get nulls."""
        value = F.col(value_col)
        in_bucket = F.shiftright(value, self.bucket_bits) == F.col("_bucket")
        join_condition = in_bucket & value.between(F.col("_low"), F.col("_high"))
        return df.join(self.pieces, join_condition, "left").drop(*_BOUND_COLUMNS)


def _split_ranges_by_bucket(
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    domain: tuple[int, int],
    bucket_bits: int,
    payload_cols: list[str],
) -> DataFrame:
    low = F.greatest(start_col, F.lit(domain[0]))
    high = F.least(end_col, F.lit(domain[1]))
    buckets = F.sequence(
        F.shiftright(low, bucket_bits), F.shiftright(high, bucket_bits)
    )
    bucket_start = F.shiftleft("_bucket", bucket_bits)
    return (
        ranges.where((F.col(start_col) <= F.col(end_col)) & (low <= high))
        .withColumn("_bucket", F.explode(buckets))
        .select(
            "_bucket",
            F.greatest(low, bucket_start).alias("_low"),
            F.least(high, bucket_start + (2**bucket_bits - 1)).alias("_high"),
            F.col(start_col).alias("_start"),
            *payload_cols,
        )
    )


def _resolve_overlaps(segments: DataFrame, payload_cols: list[str]) -> DataFrame:
    """Split segments at every boundary in their bucket, keeping the highest start per interval."""

    def is_within_segment(boundary: Column) -> Column:
        return boundary.between(F.col("_low"), F.col("_high") + 1)

    # The bucket width limits the number of distinct boundaries, so the collected set is bounded.
    boundaries = (
        segments.select(
            "_bucket", F.explode(F.array("_low", F.col("_high") + 1)).alias("_cut")
        )
        .groupBy("_bucket")
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
    )
    split_segments = (
        segments.join(lookup_side(boundaries), "_bucket")
        .withColumn("_cuts", F.filter("_cuts", is_within_segment))
        .withColumn("_part", F.explode(F.sequence(F.lit(1), F.size("_cuts") - 1)))
        .withColumns(
            {"_low": F.expr("_cuts[_part - 1]"), "_high": F.expr("_cuts[_part] - 1")}
        )
        .select(*_BOUND_COLUMNS, "_start", *payload_cols)
    )
    return latest_per_key(split_segments, _BOUND_COLUMNS, ["_start"]).drop("_start")
