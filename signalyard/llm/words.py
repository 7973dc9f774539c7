"""64-bit word and n-gram hashing for operators that process text on executors."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Table for ``bytes.translate``: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
ALPHANUMERIC_TRANSLATION = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"

# 2^64 divided by the golden ratio: an odd constant with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of each batch. Spark reads the
    setting at execution time, so it must remain set on the session.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))


def iter_utf8_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each value in the column as UTF-8 bytes, treating null as empty."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def make_text_udf(
    func: Callable[[bytes], Any], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each text in a batch."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(func, iter_utf8_texts(texts)), arrow_type, size=len(texts))

    return F.arrow_udf(process_batch, spark_type)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` words, in order; return an empty array for shorter input."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return combined


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return sorted unique hashes; sorting is faster here than the ``np.unique`` hash table."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
