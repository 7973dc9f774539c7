"""Key-value catalog tables loaded from delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.reporting import report
from signalyard.sources.text import read_lines

FIELD_SEPARATOR = "\x01"
KEY_VALUE_COLUMNS = "key bigint, value string"


def load_key_values(
    spark: SparkSession, table_name: str, source_path: str, location: str | None = None
) -> DataFrame:
    """Append a file of ``key<U+0001>value`` lines to a catalog table, creating it if need be.

    A new table lies at ``location``, or in the warehouse. A key that is no number loads as null.
    """
    fields = F.split("raw_line", FIELD_SEPARATOR)
    parsed_df = read_lines(spark, source_path).select(
        F.get(fields, 0).try_cast("bigint"), F.get(fields, 1)
    )
    if not spark.catalog.tableExists(table_name):
        schema = StructType.fromDDL(KEY_VALUE_COLUMNS)
        spark.catalog.createTable(
            table_name, path=location, source="parquet", schema=schema
        )
    parsed_df.write.insertInto(table_name)
    table_df = spark.table(table_name)
    report("catalog table", table=table_name, rows=table_df.count())
    return table_df


def join_with_records(table_name: str, records_df: DataFrame) -> DataFrame:
    """Inner join a catalog table with key-value records on ``key``, using Spark SQL."""
    spark = records_df.sparkSession
    return spark.sql(
        "SELECT loaded.value AS loaded_value, records.key AS record_key, "
        "records.value AS record_value "
        "FROM {loaded} AS loaded JOIN {records} AS records ON loaded.key = records.key",
        loaded=spark.table(table_name),
        records=records_df,
    )
