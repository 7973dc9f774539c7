"""Strict JSON parsing using Spark's variant type, which preserves the type of every value.

A variant distinguishes a missing key (SQL null) from a JSON null, and the number 7 from the
string "7".
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generated randomly per process so that input data cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(8)


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, path: str = "", kind: str = "variant"
) -> DataFrame:
    """Parse ``json_col`` and add the value at ``path`` as a column of type ``kind``.

    The result is null on a type mismatch or if the input is not exactly one JSON value. For
    duplicate object keys, the last value is used. Spark only supports this through a session-wide
    config, which this function enables and leaves enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores content after the first value. Wrapping the input in an array that ends with
    # a sentinel forces it to parse the whole string.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    extracted = F.when(
        is_single_value, F.try_variant_get(output_col, f"$[0]{path}", kind)
    )
    return df.withColumn(output_col, wrapped).withColumn(output_col, extracted)


def build_object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema that extracts the given object keys as variants in one step."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def is_integer(value: Column) -> Column:
    """Check whether a variant is a JSON number with no fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def variant_to_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    # Any variant can be cast to string, but only a string variant can be cast to binary.
    return value.try_cast("binary").cast("string")


def variant_to_int(value: Column, default: int | None = None) -> Column:
    """Cast a variant to a 32-bit integer; return ``default`` if missing and null if invalid.

    Numbers are truncated toward zero, and true and false become 1 and 0. Strings may contain
    digits with a sign and surrounding spaces. Control characters are rejected explicitly because
    Spark's cast would trim them too.
    """
    is_invalid = variant_to_string(value).rlike("[^ -~]")
    return (
        F.when(value.isNull(), default)
        .when(is_invalid, None)
        .otherwise(value.try_cast("int"))
    )
