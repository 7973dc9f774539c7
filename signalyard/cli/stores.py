"""Commands that load and query stored tables."""

from pyspark.sql import DataFrame, SparkSession

from signalyard.cli.pacing import TriggerOptions
from signalyard.stores import catalog, cells, sales, users
from signalyard.streaming.inputs import open_stream
from signalyard.streaming.runtime import RunningJob


def load_table(
    spark: SparkSession,
    table: str,
    path: str,
    location: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Load a file of keys and values, separated by U+0001, into a catalog table and query it."""
    loaded_df = catalog.load_key_values(spark, table, path, location)
    return spark.sql(statement) if statement else loaded_df


def upsert_sales(
    spark: SparkSession,
    orders: str,
    store: str,
    product: str = "prod_id",
    quantity: str = "quantity",
) -> DataFrame:
    """Aggregate a Parquet table of orders by product and upsert the totals into a store."""
    table = sales.open_sales_table(spark, store)
    return sales.upsert_sales(table, spark.read.parquet(orders), product, quantity)


def import_users(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    pace: TriggerOptions = TriggerOptions("60 seconds"),
) -> RunningJob:
    """Stream user updates from Parquet files in a watched directory and upsert them to a store."""
    updates_df = open_stream(spark, [source], "user_writes")
    table = users.open_user_store(spark, store)
    return pace.run(checkpoint, store).start_upserts(updates_df, table)


def put_cells(
    spark: SparkSession,
    records: str,
    store: str,
    key: str,
    family: str,
    qualifiers: list[str],
) -> DataFrame:
    """Upsert columns from a Parquet table with written_at and write_id into a cell store."""
    table = cells.open_cell_store(spark, store)
    table.upsert(cells.to_cells(spark.read.parquet(records), key, family, qualifiers))
    return cells.read_cells(table)


def scan_cells(spark: SparkSession, scan: str, qualifiers: list[str]) -> DataFrame:
    """Decode a cell store scan (a Parquet table of row_key and JSON cells) into columns."""
    return cells.decode_and_report_scan(spark.read.parquet(scan), qualifiers)


def count_cell_words(
    spark: SparkSession, store: str, qualifier: str, counts: str
) -> DataFrame:
    """Count the words in one column of a cell store and upsert the counts into another table."""
    return cells.count_stored_words(
        cells.open_cell_store(spark, store, "binary"), qualifier, counts
    )
