"""Read and write CSV files with a header, using options that round-trip values losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.sources.text import require_input
from signalyard.workspace import run_with_metrics

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write a DataFrame as CSV to a new directory, with a header in each file.

    Returns whether any value contains a line break, for use as ``multiline`` in ``read_csv``.
    """

    def write(observed_df: DataFrame) -> None:
        observed_df.write.options(**CSV_OPTIONS, **_MICROSECOND_FORMATS).csv(path)

    text = F.concat_ws(
        "", *(f"`{name}`" for name, dtype in df.dtypes if dtype == "string")
    )
    multiline_count = F.count_if(text.contains("\n") | text.contains("\r"))
    return run_with_metrics(df, write, broken=multiline_count)["broken"] > 0


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, inferring the schema if none is given.

    In multiline mode, each file is read by a single task. If no value contains a line break, set
    ``multiline=False`` so that Spark can split large files.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    return reader.csv(
        require_input(spark, path), schema=schema, inferSchema=schema is None
    )
