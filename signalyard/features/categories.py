"""String indexing and one-hot encoding for categorical columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import lookup_side_with_metrics
from signalyard.operators.ordering import with_row_index


@dataclass(frozen=True)
class CategoryIndex:
    """A zero-based index of a column's non-null values, ordered by descending frequency.

    Ties are broken by code point. The index is a DataFrame, so it supports any cardinality.
    """

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, input_col: str) -> "CategoryIndex":
        """Build the index from the distinct values of ``input_col``."""
        counts = (
            df.select(F.col(input_col).alias("_value"))
            .dropna()
            .groupBy("_value")
            .count()
        )
        indexed = with_row_index(counts, [F.desc("count"), "_value"], "_index")
        table, metrics = lookup_side_with_metrics(
            indexed.select("_value", F.col("_index").cast("int")), size=F.count("*")
        )
        return cls(table, metrics["size"])

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add each value's index as ``output_col``; null and unseen values map to null."""
        return df.join(self.table.toDF(input_col, output_col), input_col, "left")

    def decode(self, df: DataFrame, index_col: str, output_col: str) -> DataFrame:
        """Add the original value for each index as ``output_col``."""
        return df.join(self.table.toDF(output_col, index_col), index_col, "left")

    def one_hot(self, index_col: str, drop_last: bool = True) -> Column:
        """One-hot encode an index; with ``drop_last``, the least frequent category is all zeros."""
        leading_zeros = F.array_repeat(F.lit(0.0), F.col(index_col))
        trailing_zeros = F.array_repeat(F.lit(0.0), self.size - 1 - F.col(index_col))
        return F.slice(
            F.concat(leading_zeros, F.lit([1.0]), trailing_zeros),
            1,
            max(self.size - drop_last, 0),
        )
