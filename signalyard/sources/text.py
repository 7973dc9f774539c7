"""Read and write plain text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard import storage
from signalyard.functions.text import split_on_space
from signalyard.operators.ordering import with_row_index
from signalyard.reporting import report
from signalyard.workspace import run_with_metrics


def require_input(spark: SparkSession, path: str) -> str:
    """Return the path or glob pattern, failing fast if it matches nothing."""
    if not storage.glob_paths(spark, path):
        raise FileNotFoundError(f"input does not exist: {path}")
    return path


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines from a file, directory or glob pattern into a ``raw_line`` column.

    Lines are split on LF, CR or CRLF unless ``line_end`` is given.
    """
    return spark.read.text(require_input(spark, path), lineSep=line_end).toDF(
        "raw_line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a 1-based ``line_no`` that continues across files in path order."""
    order_cols = ["_file", "_split", "_place"]
    lines_df = spark.read.text(require_input(spark, path)).select(
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
    )
    numbered_df = with_row_index(lines_df, order_cols, "line_no")
    return numbered_df.select((F.col("line_no") + 1).alias("line_no"), "raw_line")


def write_delimited(df: DataFrame, path: str, separator: str = "\t") -> None:
    """Write one delimited line per row to a new directory. Nulls become empty fields."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns]
    df.select(F.concat_ws(separator, *fields)).write.text(path)


def _total_word_count(text_col: str) -> Column:
    normalized = F.col(text_col)
    for separator in "\t\n\r":
        normalized = F.replace(normalized, F.lit(separator), F.lit(" "))
    return F.coalesce(
        F.sum(F.size(F.array_remove(split_on_space(normalized), ""))), F.lit(0)
    )


def check_round_trip(df: DataFrame, text_col: str, path: str) -> DataFrame:
    """Write a text column to a new directory, read it back and compare word counts.

    Returns one row with ``source_words``, ``stored_words`` and ``agree``. Source words are counted
    during the write, so the source is scanned only once.
    """
    spark = df.sparkSession
    non_null_df = df.select(text_col).where(F.col(text_col).isNotNull())
    source_words = run_with_metrics(
        non_null_df,
        lambda observed_df: observed_df.write.text(path),
        words=_total_word_count(text_col),
    )["words"]
    stored_words = (
        read_lines(spark, path).select(_total_word_count("raw_line")).first()[0]
    )
    outcome = "success" if source_words == stored_words else "failure"
    report(
        "text round trip",
        outcome=outcome,
        source_words=source_words,
        stored_words=stored_words,
    )
    return spark.range(1, numPartitions=1).select(
        F.lit(source_words).cast("bigint").alias("source_words"),
        F.lit(stored_words).cast("bigint").alias("stored_words"),
        F.lit(source_words == stored_words).alias("agree"),
    )
