"""The user store and helpers for parsing JSON user profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as json
from signalyard.operators.keyed import latest_per_key
from signalyard.stores.keyed_table import KeyedTable

WRITE_ORDER = ("written_at", "write_id")


def open_user_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open a store that keeps each user's latest name by write time, not arrival order."""
    schema_ddl = "user_id bigint, fname string, lname string, written_at timestamp, write_id bigint"
    return KeyedTable(spark, path, schema_ddl, keys=["user_id"], precedence=WRITE_ORDER)


def get_latest_names(writes_df: DataFrame) -> DataFrame:
    """Return each user's latest ``fname`` and ``lname`` from a write log."""
    names_df = writes_df.select("user_id", "fname", "lname", *WRITE_ORDER)
    return latest_per_key(names_df, ["user_id"], WRITE_ORDER).drop(*WRITE_ORDER)


def extract_favourites(records_df: DataFrame) -> DataFrame:
    """Replace ``record`` with typed name and favourites columns, dropping profiles without a name.

    ``favorite_numbers`` is empty unless every element in the profile's list is a 32-bit integer.
    """
    raw_numbers = F.try_variant_get("record", "$.favorite_numbers", "array<variant>")
    numbers = F.transform(
        raw_numbers, lambda n: F.when(json.is_integer(n), n.try_cast("int"))
    )
    all_integers = F.size(F.array_compact("favorite_numbers")) == F.size(
        "favorite_numbers"
    )
    return (
        records_df.withColumns(
            {
                "name": json.variant_to_string(F.expr("record:name")),
                "favorite_color": json.variant_to_string(
                    F.expr("record:favorite_color")
                ),
                "favorite_numbers": numbers,
            }
        )
        .where(F.col("name").isNotNull())
        .withColumn(
            "favorite_numbers",
            F.coalesce(F.when(all_integers, F.col("favorite_numbers")), F.array()),
        )
        .drop("record")
    )
