"""A table of total quantity sold per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.reporting import report
from signalyard.stores.keyed_table import KeyedTable


def open_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of ``sale_count`` keyed by ``prod_id``."""
    return KeyedTable(
        spark, path, "prod_id bigint, sale_count double", keys=["prod_id"]
    )


def upsert_sales(
    table: KeyedTable, orders_df: DataFrame, product_col: str, quantity_col: str
) -> DataFrame:
    """Upsert each ordered product's total, replacing any old total, and return the full table."""
    report("product sales", order_rows=orders_df.count())
    valid_df = orders_df.where(
        F.col(product_col).isNotNull() & F.col(quantity_col).isNotNull()
    )
    by_product = valid_df.groupBy(F.col(product_col).alias("prod_id"))
    table.upsert(by_product.agg(F.sum(quantity_col).alias("sale_count")))
    return table.read()
