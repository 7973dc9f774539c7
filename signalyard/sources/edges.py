"""Parse edge list files, where each line starts with a source and a destination vertex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.text import WHITESPACE_PATTERN, split_non_empty
from signalyard.operators.projection import evaluate_once

EDGE_LINE_PATTERN = r"\A[ \t]*(\d{1,18})[ \t]+(\d{1,18})(?:[ \t]|\z)"


def parse_edges(lines_df: DataFrame) -> DataFrame:
    """Parse numeric ``src`` and ``dst`` vertex IDs, ignoring extra fields and malformed lines."""
    vertex_exprs = {
        name: F.regexp_extract("raw_line", EDGE_LINE_PATTERN, group)
        for name, group in (("src", 1), ("dst", 2))
    }
    edges_df = evaluate_once(lines_df, **vertex_exprs).where(F.col("src") != "")
    return edges_df.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")


def parse_string_edges(lines_df: DataFrame) -> DataFrame:
    """Parse the first two whitespace-separated tokens as ``src`` and ``dst``; skip short lines."""
    tokens_df = evaluate_once(
        lines_df, names=split_non_empty("raw_line", WHITESPACE_PATTERN)
    )
    return tokens_df.where("size(names) > 1").selectExpr(
        "names[0] AS src", "names[1] AS dst"
    )
