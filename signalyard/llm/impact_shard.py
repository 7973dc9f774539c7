"""A single shard of an impact-ordered index, with score-at-a-time search.

Each vector component is quantised to a small integer ``impact``. A segment is the posting list for
one impact in one dimension, and segments are sorted by descending absolute impact (Anh and Moffat,
2006). A vector's residual, the part not covered by the segments read so far, can add at most its
norm times the query's norm to the score. This bound prunes vectors that cannot reach the top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from signalyard.operators.blocks import matrix_to_list_array, as_numpy

SCHEMA = (
    "ids array<bigint>, vectors array<array<bigint>>, step double, "
    "dimensions array<int>, impacts array<int>, postings array<array<int>>"
)
MAX_IMPACT = 31

# Rescoring one component costs about as much as reading this many postings.
_RESCORING_COST = 2
_COMPONENTS_PER_CHUNK = 2**18
_INT64_INFO = np.iinfo(np.int64)


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack integer lists as rows, truncated or zero-padded to ``width`` (default: longest list)."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = as_numpy(lists.value_lengths())
    rows = np.repeat(np.arange(len(lists)), lengths)
    columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    matrix = np.zeros((len(lists), width or max(lengths.max(), 1)), np.int64)
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = as_numpy(lists.flatten())[in_bounds]
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(float), axis=1)


@dataclass
class Shard:
    """Vectors sorted by id, with their segments stored as parallel arrays."""

    ids: np.ndarray
    vectors: np.ndarray
    step: float
    dimensions: np.ndarray
    impacts: np.ndarray
    postings: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        """Index the vectors, omitting postings for components that quantise to zero."""
        id_order = np.argsort(ids)
        ids, vectors = ids[id_order], vectors[id_order]
        step = max(np.abs(vectors.astype(float)).max() / MAX_IMPACT, 1.0)
        quantised = np.rint(vectors / step).astype(np.int32)
        rows, dimensions = np.nonzero(quantised)
        impacts = quantised[rows, dimensions]
        segment_keys = (-np.abs(impacts) * vectors.shape[1] + dimensions) * 2 + (
            impacts < 0
        )
        order = np.argsort(segment_keys, kind="stable")
        segment_starts = np.unique(segment_keys[order], return_index=True)[1]
        postings = np.split(rows[order], segment_starts)[1:]
        return cls(
            ids,
            vectors,
            step,
            dimensions[order[segment_starts]],
            impacts[order[segment_starts]],
            postings,
        )

    def to_row(self) -> dict[str, pa.Array]:
        """Serialise the shard to the Arrow columns of a single table row."""
        columns = {
            "ids": pa.array(self.ids),
            "vectors": matrix_to_list_array(self.vectors),
            "dimensions": pa.array(self.dimensions, pa.int32()),
            "impacts": pa.array(self.impacts, pa.int32()),
            "postings": pa.array(self.postings, pa.list_(pa.int64())).cast(
                pa.list_(pa.int32())
            ),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(c)], c)
            for name, c in columns.items()
        }
        return {**list_columns, "step": pa.array([self.step])}

    @classmethod
    def from_row(cls, table: pa.Table) -> "Shard":
        """Deserialise a shard from the first row of an Arrow table."""
        names = ("ids", "vectors", "dimensions", "impacts")
        arrays = {name: as_numpy(table[name][0].values) for name in names}
        postings = [
            as_numpy(rows.values).astype(np.intp)
            for rows in table["postings"][0].values
        ]
        return cls(step=table["step"][0].as_py(), postings=postings, **arrays)

    def __post_init__(self) -> None:
        quantised = np.rint(self.vectors / self.step)
        # Allow for rounding error in float32 sums.
        tolerance = _row_norms(self.vectors) * (self.vectors.shape[1] + 8) * 2.0**-22
        self._unread = [
            _row_norms(
                self.vectors - self.step * quantised * (np.abs(quantised) >= magnitude)
            )
            + tolerance
            for magnitude in range(MAX_IMPACT + 1)
        ]
        self._counts = np.array([len(rows) for rows in self.postings], np.int64)
        self._longest = _row_norms(self.vectors).max()

    def _exact(
        self, rows: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products of vector-query pairs, clamped to the int64 range."""
        may_overflow = self._longest * _row_norms(queries).max() >= _INT64_INFO.max / 2
        scores = np.empty(len(rows), np.int64)
        chunk_size = max(_COMPONENTS_PER_CHUNK // queries.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            left = self.vectors[rows[chunk]]
            right = queries[query_indices[chunk]]
            if may_overflow:
                scores[chunk] = (
                    (left.astype(object) * right)
                    .sum(1)
                    .clip(_INT64_INFO.min, _INT64_INFO.max)
                )
            else:
                scores[chunk] = np.einsum("ij,ij->i", left, right)
        return scores

    def _partial_scores(
        self, unit_queries: np.ndarray, scores: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Add segments to ``scores``, yielding (magnitude, unread postings) after each impact level."""
        magnitudes = np.abs(self.impacts)
        weights = (self.impacts * self.step).astype(np.float32)
        for magnitude in range(MAX_IMPACT, 0, -1):
            for segment in np.flatnonzero(magnitudes == magnitude):
                scores[self.postings[segment]] += (
                    weights[segment] * unit_queries[self.dimensions[segment]]
                )
            yield magnitude, self._counts[magnitudes < magnitude].sum()

    def possible_members(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a (vectors, queries) mask of top-``k`` candidates and the unread posting count.

        The lowest exact score among the current top ``k`` is a threshold that every candidate must
        be able to reach. Stop early once rescoring the candidates is cheaper than reading the
        remaining postings.
        """
        if eligible.sum(axis=0).min() <= k:
            return eligible, self._counts.sum()
        query_norms = np.maximum(_row_norms(queries), 1.0)
        unit_queries = np.ascontiguousarray(queries.T / query_norms, np.float32)
        scores = np.where(eligible, np.float32(0), np.float32(-np.inf))
        query_indices = np.repeat(np.arange(len(queries)), k)
        next_prune_at = self._counts.sum() / 2
        for magnitude, num_unread in self._partial_scores(unit_queries, scores):
            if num_unread > next_prune_at:
                continue
            top_rows = np.argpartition(scores.T, -k, axis=1)[:, -k:].ravel()
            lower_bounds = (
                self._exact(top_rows, queries, query_indices).reshape(-1, k).min(axis=1)
            )
            upper_bounds = scores + self._unread[magnitude].astype(np.float32)[:, None]
            thresholds = np.where(
                lower_bounds > _INT64_INFO.min, lower_bounds / query_norms, -np.inf
            )
            candidate_mask = eligible & (upper_bounds >= thresholds)
            if candidate_mask.sum() * queries.shape[
                1
            ] * _RESCORING_COST <= num_unread * len(queries):
                break
            next_prune_at = num_unread / 2
        return candidate_mask, num_unread

    def search(
        self, queries: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, ids and scores of each query's top ``k``; ties go to the lower id."""
        rows, query_indices = np.nonzero(self.possible_members(queries, eligible, k)[0])
        scores = self._exact(rows, queries, query_indices)
        order = np.lexsort((~scores, query_indices))
        top_k = order[
            np.arange(len(order))
            - query_indices[order].searchsorted(query_indices[order])
            < k
        ]
        return query_indices[top_k], self.ids[rows[top_k]], scores[top_k]
