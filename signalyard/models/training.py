"""Shared training utilities: train/test splitting, label indexing and model persistence."""

import math
from typing import Any, NamedTuple

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.sampling import SEED, held_out
from signalyard.session import ROWS_PER_TASK

MAX_CLASSES = 10_000

IS_TEST = "held_out"


class Trained(NamedTuple):
    """A fitted model and its predictions for both the training and test rows."""

    model: Any
    scored: DataFrame


def with_holdout(df: DataFrame, test: float | DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``held_out`` flag marking a random fraction of rows or an appended test set."""
    if isinstance(test, DataFrame):
        train_df = df.withColumn(IS_TEST, F.lit(False))
        return train_df.unionByName(test.withColumn(IS_TEST, F.lit(True)))
    if not 0 <= test < 1:
        raise ValueError(f"the test share must be at least 0 and under 1, not {test}")
    return df.withColumn(IS_TEST, held_out("point_id", test, seed))


def is_test() -> Column:
    """Return the boolean column that marks test rows."""
    return F.col(IS_TEST)


def require_non_empty(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise if it is empty; Spark estimators give unclear errors in that case."""
    if df.isEmpty():
        raise ValueError("there are no rows to learn from")
    return df


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, or raise if it is empty."""
    return require_non_empty(df.where(~is_test()))


def split_sizes() -> dict[str, Column]:
    """Return aggregate expressions that count the training and test rows."""
    return {"training_rows": F.count_if(~is_test()), "test_rows": F.count_if(is_test())}


def coalesce_small_table(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a small DataFrame to reduce task overhead in each training iteration."""
    return require_non_empty(df).coalesce(math.ceil(row_count / ROWS_PER_TASK))


def distinct_labels(
    df: DataFrame, label_col: str, max_classes: int = MAX_CLASSES
) -> list:
    """Return the distinct labels in ascending order; a label's position is its class index.

    Raises if there are more than ``max_classes``, since every task holds a model of all classes.
    """
    label_rows = (
        df.select(label_col).distinct().orderBy(label_col).take(max_classes + 1)
    )
    if len(label_rows) > max_classes:
        raise ValueError(f"{label_col} has over {max_classes} values")
    return [value for (value,) in label_rows]


def class_index(label_col: str, classes: list) -> Column:
    """Return the label's zero-based index in ``classes``, or -1 if it is not found."""
    return (F.array_position(F.lit(classes), F.col(label_col)) - 1).cast("int")


def saved_and_reloaded(model: Model, path: str) -> Model:
    """Save a model to a new directory and reload it, so jobs score with the persisted model."""
    model.save(path)
    return type(model).load(path)
