"""Helpers for conforming DataFrames to a store's declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def column_definitions(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns in schema order, filling missing columns with nulls."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    cast_exprs = [
        f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs)
