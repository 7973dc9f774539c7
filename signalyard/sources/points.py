"""Parse, validate and format dense points stored as a ``features`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import is_finite
from signalyard.functions.text import split_non_empty
from signalyard.functions.vectors import all_finite
from signalyard.operators.projection import evaluate_once


def feature_names(num_features: int) -> list[str]:
    """Return the feature names f1, f2, ... for a vector of the given size."""
    return [f"f{index}" for index in range(1, num_features + 1)]


def filter_valid_points(df: DataFrame, num_features: int) -> DataFrame:
    """Keep rows whose ``features`` consist of exactly ``num_features`` finite numbers."""
    return df.where((F.size("features") == num_features) & all_finite("features"))


def parse_points(
    lines_df: DataFrame, num_features: int, labelled: bool = True
) -> DataFrame:
    """Replace ``raw_line`` with ``features`` and, if labelled, ``label``; drop malformed lines.

    Numbers may be separated by commas or whitespace and wrapped in brackets, as in
    ``(1,[0.5,2])``, ``1,0.5 2`` and ``1 0.5 2``. The label, if any, comes first.
    """
    other_cols = [name for name in lines_df.columns if name != "raw_line"]
    values = split_non_empty("raw_line", r"[\s,()\[\]]+").try_cast("array<double>")
    parsed_df = evaluate_once(lines_df, *other_cols, features=values)
    if labelled:
        parsed_df = parsed_df.select(
            *other_cols,
            F.get("features", 0).alias("label"),
            F.slice("features", 2, num_features + 1).alias("features"),
        ).where(is_finite("label"))
    return filter_valid_points(parsed_df, num_features)


def format_point(label_col: str | None = None) -> Column:
    """Format a point as ``[0.5,2.0]`` or, with a label column, as ``(1,[0.5,2.0])``."""
    vector_text = F.concat(
        F.lit("["),
        F.array_join(F.col("features").cast("array<string>"), ","),
        F.lit("]"),
    )
    if label_col is None:
        return vector_text
    return F.concat(
        F.lit("("), F.col(label_col).cast("string"), F.lit(","), vector_text, F.lit(")")
    )
