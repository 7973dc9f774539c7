"""Single-pass means and covariances of low-dimensional vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.blocks import sum_over_blocks


@dataclass(frozen=True)
class Moments:
    """The sum of outer products of (1, vector - origin) over a set of rows.

    The origin is one of the input vectors, so a large common offset causes no precision loss and
    a constant feature has a variance of exactly 0.
    """

    origin: np.ndarray
    sums: np.ndarray

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two groups computed in the same pass."""
        return Moments(self.origin, self.sums + other.sums)

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.sums[0, 0])

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.origin + self.sums[0, 1:] / max(self.count, 1)

    def covariance(self, sample: bool = False) -> np.ndarray:
        """Return the population covariance matrix, or the sample covariance if ``sample``."""
        totals = self.sums[0, 1:]
        scatter = self.sums[1:, 1:] - np.outer(totals, totals) / max(self.count, 1)
        return scatter / max(self.count - sample, 1)


def moments_per_group(
    df: DataFrame, vector: Column, group_id: Column, num_groups: int
) -> list[Moments]:
    """Compute the moments of equal-length vectors for a few groups with zero-based IDs."""
    first_row = df.select(vector).first()
    origin = np.array(first_row[0] if first_row else [])

    def compute_gram_matrices(block: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        shifted = np.column_stack([np.ones(len(block)), block - origin])
        group_matrices = (shifted[group_ids == i] for i in range(num_groups))
        return np.array([matrix.T @ matrix for matrix in group_matrices])

    size = len(origin) + 1
    vectors_df = df.select(vector.alias("vector"), group_id.alias("group"))
    sums = sum_over_blocks(vectors_df, compute_gram_matrices, (num_groups, size, size))
    return [Moments(origin, group_sums) for group_sums in sums]


def compute_moments(df: DataFrame, vector_col: str) -> Moments:
    """Compute the moments of a column of equal-length vectors."""
    return moments_per_group(df, F.col(vector_col), F.lit(0), 1)[0]
