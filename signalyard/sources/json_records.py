"""Parse and store JSON records whose schema is not known in advance.

Records are stored as variants, so a value of an unexpected type affects only its own record.
With a fixed inferred schema, it would widen the whole column to string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.json_values import with_parsed_json
from signalyard.operators.projection import evaluate_once
from signalyard.session import scoped_settings


def parse_json_records(df: DataFrame, json_col: str) -> DataFrame:
    """Replace ``json_col`` with a variant ``record``, dropping rows that are not JSON objects."""
    other_cols = [name for name in df.columns if name != json_col]
    parsed_df = with_parsed_json(
        df.where(F.col(json_col).rlike(r"\A\s*\{")), "record", json_col
    )
    return evaluate_once(parsed_df, *other_cols, record=F.col("record")).where(
        "record IS NOT NULL"
    )


def infer_schema(records_df: DataFrame) -> str:
    """Return the merged schema of all records, including nested fields."""
    return records_df.select(F.schema_of_variant_agg("record")).first()[0]


def write_and_reload_records(records_df: DataFrame, path: str) -> DataFrame:
    """Write the records to a new Parquet directory and read them back."""
    spark = records_df.sparkSession
    # Shredding stores a field's integers as decimals if any record has a fractional value there.
    with scoped_settings(spark, {"spark.sql.variant.writeShredding.enabled": False}):
        records_df.write.parquet(path)
    return spark.read.schema(records_df.schema).parquet(path)
