"""Exact and sampled cosine similarity between the columns of a sparse matrix.

Both methods compute a Gram matrix. Each task multiplies its own row blocks, so the shuffle size
scales with the number of co-occurring column pairs rather than the number of rows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.numbers import deterministic_uniform
from signalyard.operators.blocks import as_numpy
from signalyard.reporting import report
from signalyard.sources.libsvm import SparsePoints
from signalyard.workspace import materialize_with_metrics

# Expected number of sampled rows for a column pair at the threshold; gives about 7% error.
SAMPLES_AT_THRESHOLD = 200

# Maximum number of active columns for a row block to be multiplied as a single dense matrix.
DENSE_COLUMNS = 512

_PRODUCTS_SCHEMA = "left_index int, right_index int, product double"


class Entries(NamedTuple):
    """The stored entries of a sparse row block in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "Entries":
        """Filter the entries with a boolean mask."""
        return Entries(*(array[mask] for array in self))


def _column_norms(points: SparsePoints) -> np.ndarray:
    """Return L2 norms by column index. Indices have up to six digits, so this is at most 8 MB."""
    sum_of_squares = F.sum(F.col("entry") * F.col("entry")).alias("squares")
    squared_norms = (
        points.entries().groupBy("column_index").agg(sum_of_squares).toArrow()
    )
    norms = np.ones(points.width + 1)
    norms[as_numpy(squared_norms["column_index"])] = np.sqrt(
        as_numpy(squared_norms["squares"])
    )
    return norms


def _block_products(entries: Entries) -> Iterator[pa.RecordBatch]:
    """Yield the dot products of column pairs that co-occur in a row block."""
    rows, columns, values = entries
    active_columns, local_indices = np.unique(columns, return_inverse=True)
    if len(active_columns) < 2:
        return
    if len(active_columns) > DENSE_COLUMNS and rows[0] < rows[-1]:
        in_first_half = rows <= (rows[0] + rows[-1]) // 2
        yield from _block_products(entries.where(in_first_half))
        yield from _block_products(entries.where(~in_first_half))
        return
    block = np.zeros((rows[-1] - rows[0] + 1, len(active_columns)))
    block[rows - rows[0], local_indices] = values
    is_nonzero = (block != 0).astype(np.float32)
    for start in range(0, len(active_columns), DENSE_COLUMNS):
        column_slice = slice(start, start + DENSE_COLUMNS)
        left, right = np.nonzero(
            np.triu(is_nonzero[:, column_slice].T @ is_nonzero, start + 1)
        )
        products = (block[:, column_slice].T @ block)[left, right]
        yield pa.record_batch(
            {
                "left_index": active_columns[start + left],
                "right_index": active_columns[right],
                "product": products,
            }
        )


def _cosine_similarities(
    df: DataFrame, lengths: np.ndarray, floor: float = 0.0
) -> DataFrame:
    """Compute pairwise dot products of the L2-normalised columns.

    Entries with a magnitude below ``floor`` are stochastically rounded up to it or dropped, based
    on ``draws``, which preserves their expected value.
    """
    broadcast_norms = df.sparkSession.sparkContext.broadcast(lengths)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = (
                as_numpy(batch[name].flatten()) for name in ("indices", "entries")
            )
            magnitudes = abs(values) / broadcast_norms.value[columns]
            cutoffs = floor * as_numpy(batch["draws"].flatten()) if floor else 0
            rows = as_numpy(batch["indices"].value_parent_indices())
            clipped_entries = Entries(
                rows, columns, np.sign(values) * magnitudes.clip(min=floor)
            )
            yield from _block_products(clipped_entries.where(magnitudes > cutoffs))

    partials_df = df.mapInArrow(compute_partial_products, _PRODUCTS_SCHEMA)
    return partials_df.groupBy("left_index", "right_index").agg(
        F.sum("product").alias("cosine")
    )


def exact_similarities(
    points: SparsePoints, lengths: np.ndarray | None = None
) -> DataFrame:
    """Return the ``cosine`` of each co-occurring column pair (``left_index`` < ``right_index``)."""
    lengths = _column_norms(points) if lengths is None else lengths
    return _cosine_similarities(points.rows.select("indices", "entries"), lengths)


def sampled_similarities(
    points: SparsePoints, threshold: float, seed: int, lengths: np.ndarray | None = None
) -> DataFrame:
    """Return unbiased similarity estimates that are reliable at or above ``threshold``.

    Based on Zadeh and Goel (2013). An entry's sampling probability scales with its magnitude
    relative to its column norm, so the error is independent of the data's scale and row count.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    lengths = _column_norms(points) if lengths is None else lengths
    draws = F.transform(
        "indices", lambda index: deterministic_uniform(seed, "point_id", index)
    )
    df = points.rows.select("indices", "entries", draws.alias("draws"))
    return _cosine_similarities(
        df, lengths, floor=math.sqrt(threshold / SAMPLES_AT_THRESHOLD)
    )


def compare_similarities(
    points: SparsePoints, threshold: float, seed: int
) -> DataFrame:
    """Return each pair's exact ``cosine`` and its ``estimate`` (0 if the pair was not sampled)."""
    norms = _column_norms(points)
    sampled_df = sampled_similarities(points, threshold, seed, norms)
    estimates_df = sampled_df.withColumnRenamed("cosine", "estimate")
    exact_df = exact_similarities(points, norms)
    pairs_df, metrics = materialize_with_metrics(
        exact_df.join(estimates_df, ["left_index", "right_index"], "left").fillna(
            {"estimate": 0.0}
        ),
        mean_absolute_error=F.expr("avg(abs(estimate - cosine))"),
    )
    report("column similarities", **metrics)
    return pairs_df
