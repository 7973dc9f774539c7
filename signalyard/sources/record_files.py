"""Read and write self-describing files: Parquet, or Avro if its Spark package is loaded."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from signalyard.sources.text import require_input

# Maps Avro primitive and named scalar types to Spark types.
_AVRO_SCALARS = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "enum": StringType(),
    "bytes": BinaryType(),
    "fixed": BinaryType(),
}


def avro_to_spark_type(avro_schema: str | list | dict) -> DataType:
    """Convert a parsed Avro schema to a Spark type. Unions must have exactly one non-null type."""
    match avro_schema:
        case ["null", inner] | [inner, "null"] | [inner]:
            return avro_to_spark_type(inner)
        case {"type": "record", "fields": fields}:
            return StructType(
                [StructField(f["name"], avro_to_spark_type(f["type"])) for f in fields]
            )
        case {"type": "array", "items": items}:
            return ArrayType(avro_to_spark_type(items))
        case {"type": "map", "values": values}:
            return MapType(StringType(), avro_to_spark_type(values))
        case {"type": inner}:
            return avro_to_spark_type(inner)
        case str() if avro_schema in _AVRO_SCALARS:
            return _AVRO_SCALARS[avro_schema]
    raise ValueError(f"unsupported Avro type: {avro_schema}")


def write_records(
    records_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write records to a new directory in a self-describing file format."""
    records_df.write.format(file_format).save(path)


def read_records(
    spark: SparkSession,
    path: str,
    reader_schema: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all fields from the files, or only those in ``reader_schema`` if it is given.

    The reader schema is either an Avro record schema in JSON or a DDL string.
    """
    reader = spark.read.format(file_format)
    if reader_schema and reader_schema.lstrip().startswith("{"):
        reader = reader.schema(avro_to_spark_type(json.loads(reader_schema)))
    elif reader_schema:
        reader = reader.schema(reader_schema)
    return reader.load(require_input(spark, path))
