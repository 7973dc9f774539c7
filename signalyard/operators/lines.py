"""Word count and integer sorting jobs for line-oriented text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.text import split_on_space_drop_trailing, split_on_space
from signalyard.operators.keyed import count_elements
from signalyard.operators.ordering import sorted_positions


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Compute ``word_count`` per token, splitting on each space or newline; empty tokens count."""
    single_line = F.replace(F.col(text_col), F.lit("\n"), F.lit(" "))
    return count_elements(df, split_on_space(single_line), "word", "word_count")


def count_paragraph_words(paragraphs: DataFrame, text_col: str) -> DataFrame:
    """Compute ``wcount`` per word, ignoring trailing spaces in each paragraph."""
    return count_elements(
        paragraphs, split_on_space_drop_trailing(F.col(text_col)), "word", "wcount"
    )


def sort_integers(lines: DataFrame) -> DataFrame:
    """Parse space-separated integers into ``number`` and assign each a global ``sort_index``."""
    tokens = lines.select(F.explode(split_on_space("raw_line")).alias("piece"))
    integers = tokens.where(F.col("piece").rlike(r"\A-?\d{1,18}\z"))
    return sorted_positions(
        integers.selectExpr("bigint(piece) AS number"), "number", "sort_index"
    )
