"""HBase-style cell stores with one value per (row key, column family, qualifier)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.lines import count_paragraph_words
from signalyard.operators.projection import evaluate_once
from signalyard.reporting import report
from signalyard.stores.keyed_table import KeyedTable
from signalyard.workspace import materialize_with_metrics

CELL_KEY = ("row_key", "column_family", "qualifier")

# Schema of a single JSON cell in a scan record.
SCAN_CELL = "row string, columnFamily string, qualifier string, timestamp string, type string, value string"


def open_cell_store(
    spark: SparkSession, path: str, value_type: str = "string"
) -> KeyedTable:
    """Open a store that keeps the latest put per cell, breaking ties by highest ``write_id``."""
    schema_ddl = (
        "row_key string, column_family string, qualifier string, "
        f"cell_value {value_type}, written_at timestamp, write_id bigint"
    )
    return KeyedTable(
        spark, path, schema_ddl, CELL_KEY, precedence=("written_at", "write_id")
    )


def to_cells(
    writes_df: DataFrame, key_col: str, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Unpivot wide records with ``written_at`` and ``write_id`` into one put per non-null value."""
    puts_df = writes_df.unpivot(
        [key_col, "written_at", "write_id"], qualifiers, "qualifier", "cell_value"
    )
    return puts_df.where(F.col("cell_value").isNotNull()).withColumns(
        {"row_key": F.col(key_col).cast("string"), "column_family": F.lit(family)}
    )


def read_cells(store: KeyedTable) -> DataFrame:
    """Read the current cells, with their write time in epoch milliseconds as ``cell_millis``."""
    return store.read().select(
        *CELL_KEY, "cell_value", F.unix_millis("written_at").alias("cell_millis")
    )


def count_stored_words(store: KeyedTable, qualifier: str, path: str) -> DataFrame:
    """Count the words in a column of UTF-8 bytes and upsert the counts into the table at ``path``.

    Invalid UTF-8 sequences are decoded as the Unicode replacement character.
    """
    text = F.make_valid_utf8(F.col("cell_value").cast("string")).alias("text")
    paragraphs_df = store.read().where(F.col("qualifier") == qualifier).select(text)
    counts_table = KeyedTable(
        store.spark, path, "word string, wcount bigint", keys=["word"]
    )
    counts_table.upsert(count_paragraph_words(paragraphs_df, "text"))
    return counts_table.read()


def encode_scan(cells_df: DataFrame) -> DataFrame:
    """Encode cells as one scan record per ``row_key``, with newline-delimited JSON in ``cells``."""
    cell = F.struct(
        F.col("row_key").alias("row"),
        F.col("column_family").alias("columnFamily"),
        "qualifier",
        F.col("cell_millis").cast("string").alias("timestamp"),
        F.lit("Put").alias("type"),
        F.col("cell_value").alias("value"),
    )
    return cells_df.groupBy("row_key").agg(
        F.listagg(F.to_json(cell), "\n").alias("cells")
    )


def decode_scan(records_df: DataFrame, qualifiers: Sequence[str]) -> DataFrame:
    """Decode scan records into one column per qualifier, without a shuffle.

    Adds ``cell_count`` and ``last_millis``. If a cell has multiple versions, the latest is used.
    """

    def to_versioned_cell(cell: Column) -> Column:
        millis = cell["timestamp"].try_cast("bigint").alias("millis")
        return F.struct(
            millis, cell["qualifier"].alias("qualifier"), cell["value"].alias("value")
        )

    def get_latest_cell(qualifier: str) -> Column:
        return F.array_max(
            F.filter("parsed", lambda cell: cell["qualifier"] == qualifier)
        )

    cells = F.transform(
        F.split("cells", "\n"), lambda line: F.from_json(line, SCAN_CELL)
    )
    return evaluate_once(
        records_df, "row_key", parsed=F.transform(cells, to_versioned_cell)
    ).select(
        "row_key",
        F.size("parsed").alias("cell_count"),
        *(
            get_latest_cell(qualifier)["value"].alias(qualifier)
            for qualifier in qualifiers
        ),
        F.array_max("parsed.millis").alias("last_millis"),
    )


def decode_and_report_scan(
    records_df: DataFrame, qualifiers: Sequence[str]
) -> DataFrame:
    """Decode and materialize a full scan, and report its row count."""
    decoded_df, metrics = materialize_with_metrics(
        decode_scan(records_df, qualifiers), rows=F.count("*")
    )
    report("cell scan", **metrics)
    return decoded_df
