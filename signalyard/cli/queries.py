"""Command for running predefined queries."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from signalyard.cli.parser import iter_public_functions
from signalyard.plans import (
    connections,
    dataflow,
    features,
    graph,
    language,
    mining,
    models,
    movies,
    sources,
    streaming,
)

QUERIES = {
    function.__name__: function
    for module in (
        connections,
        dataflow,
        sources,
        streaming,
        graph,
        movies,
        language,
        models,
        features,
        mining,
    )
    for function in iter_public_functions(module)
}


def query(spark: SparkSession, name: Literal[*QUERIES], tables: str) -> DataFrame:
    """Run a predefined query against a directory of Parquet tables."""
    return QUERIES[name](spark, tables)


query.__doc__ += "\n" + "".join(
    f"\n{name}\n    {function.__doc__.splitlines()[0]}"
    for name, function in QUERIES.items()
)
