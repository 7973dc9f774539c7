"""Parse labelled sparse points in LIBSVM format: ``label index:value index:value ...``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.vectors import normalize_negative_zeros, sparse_vector
from signalyard.reporting import report
from signalyard.workspace import run_with_metrics, new_work_path

_NUMBER_PATTERN = r"[+-]?\d{1,15}(?:\.\d++)?+"
# The possessive quantifier avoids a regex stack overflow on lines with many entries.
_LIBSVM_LINE_PATTERN = (
    rf"\A *+{_NUMBER_PATTERN}(?: ++\d{{1,6}}:{_NUMBER_PATTERN})*+ *+\z"
)


@dataclass(frozen=True)
class SparsePoints:
    """Stored sparse points with ``point_id``, ``label``, 1-based ``indices`` and ``entries``."""

    rows: DataFrame
    count: int
    width: int

    def entries(self) -> DataFrame:
        """Return one row of ``label``, ``column_index`` and ``entry`` per non-zero entry."""
        entries_df = self.rows.select(
            "label", F.inline(F.arrays_zip("indices", "entries"))
        )
        return entries_df.toDF("label", "column_index", "entry").where("entry != 0")

    def all_columns(self, first: int = 1) -> DataFrame:
        """Return every ``column_index`` from ``first`` through ``width``, including unused ones."""
        indices_df = self.rows.sparkSession.range(
            first, self.width + 1, numPartitions=1
        )
        return indices_df.select(F.col("id").cast("int").alias("column_index"))

    def vector(self) -> Column:
        """Return an expression that converts a row's entries to a sparse ML vector."""
        zero_based = F.transform("indices", lambda index: index - 1)
        return sparse_vector(
            F.lit(max(self.width, 1)), zero_based, normalize_negative_zeros("entries")
        )


def parse_libsvm(lines_df: DataFrame, text_col: str) -> DataFrame:
    """Parse each line into a row, keeping ``point_id``. Invalid lines get a null ``label``.

    Spark's built-in reader is not used because it fails on malformed lines and cannot keep an ID.
    """
    valid_line = F.when(F.col(text_col).rlike(_LIBSVM_LINE_PATTERN), F.ltrim(text_col))
    parsed_df = lines_df.select("point_id", valid_line.alias("line")).select(
        "point_id",
        F.substring_index("line", " ", 1).cast("double").alias("label"),
        F.regexp_extract_all("line", F.lit(r" (\d++):"))
        .cast("array<int>")
        .alias("indices"),
        F.regexp_extract_all("line", F.lit(":([^ ]++)"))
        .cast("array<double>")
        .alias("entries"),
    )
    has_valid_indices = F.expr(
        "indices = sort_array(array_distinct(array_remove(indices, 0)))"
    )
    return parsed_df.withColumn("label", F.when(has_valid_indices, F.col("label")))


def load_sparse_points(
    lines_df: DataFrame,
    text_col: str,
    path: str | None = None,
    width: int | None = None,
) -> SparsePoints:
    """Parse the lines once, write valid points to Parquet and report the rejected line count.

    ``width`` defaults to the largest feature index. Set it explicitly when, for example, a test set
    must match the dimensions of its training set.
    """
    spark = lines_df.sparkSession
    path = path or new_work_path(spark, "points")
    parsed_df = parse_libsvm(lines_df, text_col)
    is_valid = F.col("label").isNotNull()
    metrics = run_with_metrics(
        parsed_df,
        lambda df: df.where(is_valid).write.parquet(path),
        points=F.count("label"),
        rejected_lines=F.count_if(~is_valid),
        width=F.coalesce(F.max(F.when(is_valid, F.array_max("indices"))), F.lit(0)),
    )
    report("sparse points", **metrics)
    if width is not None and metrics["width"] > width:
        raise ValueError(f"index {metrics['width']} exceeds the given width {width}")
    stored_df = spark.read.schema(parsed_df.schema).parquet(path)
    return SparsePoints(
        stored_df, metrics["points"], metrics["width"] if width is None else width
    )
