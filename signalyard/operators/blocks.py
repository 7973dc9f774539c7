"""Linear algebra on row blocks, using NumPy on the executors."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRIES_PER_BLOCK = 4000


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a 64-bit matrix if it holds equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = as_numpy(column.flatten())
    upcast_values = values.astype(np.promote_types(values.dtype, np.int64), copy=False)
    return upcast_values.reshape(len(column), -1 if len(column) else 0)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def equal_length_blocks(*columns: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """Batch ragged columns into size-limited blocks of equal-length rows, one matrix per column."""
    lengths = as_numpy(columns[0].value_lengths())
    for length in np.unique(lengths[lengths > 0]):
        indices, block_size = np.flatnonzero(lengths == length), math.ceil(
            ENTRIES_PER_BLOCK / length
        )
        for start in range(0, len(indices), block_size):
            yield [
                as_numpy(column.take(indices[start : start + block_size]))
                for column in columns
            ]


def sum_over_batches(
    rows: DataFrame, aggregate_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``aggregate_fn`` over all record batches, passing each column as an Arrow array.

    Each task emits one partial sum. These are added element-wise in a shuffle, so the driver
    receives a single array of ``shape`` regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += aggregate_fn(*batch.columns)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"element": nonzero_indices, "partial": total.flat[nonzero_indices]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "element bigint, partial double")
    sums = (
        partial_sums.groupBy("element").agg(F.sum("partial").alias("total")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[as_numpy(sums["element"])] = as_numpy(sums["total"])
    return result


def sum_over_blocks(
    rows: DataFrame, aggregate_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Run ``sum_over_batches`` on dense rows, passing each column as a NumPy array."""
    return sum_over_batches(
        rows, lambda *columns: aggregate_fn(*map(as_numpy, columns)), shape
    )
