"""Shingle sets, their circulant MinHash bands (Li and Li, 2022), and their exact comparison."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from signalyard.llm.words import distinct, ngram_hashes, word_hashes
from signalyard.operators.sampling import SEED

_DOMAIN_BITS = 20
_MIN_BAND_PROBABILITY = 0.3
_MAX_BAND_ROWS = 16
_SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of ``words``-word shingles reach a Jaccard ``threshold``.

    The bands are laid out so that a pair just at the threshold shares none with at most
    ``miss_chance``; the chance falls quickly for pairs above it.
    """

    threshold: float = 0.8
    words: int = 5
    miss_chance: float = 1e-6
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_chance < 1 and self.words >= 1
        ):
            raise ValueError(f"impossible settings: {self}")

    def banding(self) -> tuple[int, int]:
        """The number of bands and of coordinates in each."""
        chances = [self.threshold**rows for rows in range(1, _MAX_BAND_ROWS + 1)]
        rows = max(sum(chance >= _MIN_BAND_PROBABILITY for chance in chances), 1)
        miss = max(1 - chances[rows - 1], self.miss_chance)
        return math.ceil(math.log(self.miss_chance, miss)), rows

    def shingles(self, text: bytes) -> np.ndarray:
        """A text's set as ascending hashes; a text of fewer words is one shingle."""
        hashes = word_hashes(text.lower().split())
        return distinct(ngram_hashes(hashes, max(min(self.words, len(hashes)), 1)))

    def reached(self, shared, sizes):
        """Whether so many ``shared`` shingles link two sets whose ``sizes`` add up to that.

        The test is in whole numbers, and works on arrays as on columns.
        """
        above, below = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return shared * (above + below) >= sizes * above


class CirculantMinHash:
    """All coordinates of a signature from two permutations.

    The first scatters the shingles. Coordinate ``k`` is the least value that the second, shifted
    round by ``k``, gives any of them. A shingle's values for all shifts lie side by side in the
    second permutation, so they cost one read.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        bands, rows = similarity.banding()
        random = np.random.default_rng(similarity.seed)
        self.first, self.second = (
            random.permutation(2**_DOMAIN_BITS).astype(np.int32) for _ in range(2)
        )
        ring = np.resize(self.second, len(self.second) + bands * rows - 1)
        self._shifts = np.lib.stride_tricks.sliding_window_view(ring, bands * rows)
        self._mixers = random.integers(2**63, size=(bands, rows)) * 2 + 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The coordinates of a set that is not empty."""
        places = self.first[shingles >> (64 - _DOMAIN_BITS)]
        least = self._shifts[places[0]]
        for start in range(0, len(places), _SHINGLES_PER_CHUNK):
            values = self._shifts[places[start : start + _SHINGLES_PER_CHUNK]]
            least = np.minimum(least, values.min(axis=0))
        return least

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One hash per band of the signature; none for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._mixers.shape)
        return ((bands + 1) * self._mixers).sum(axis=1)


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of different sets, as products of their membership rows."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    owners = np.repeat(np.arange(len(sets)), [len(own) for own in sets])[order]
    again = np.r_[False, np.diff(shingles[order]) == 0]
    shared = again | np.r_[again[1:], False]
    owners = owners[shared]
    columns = np.cumsum(~again[shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    for first in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_CHUNK):
        part = slice(*columns.searchsorted([first, first + _SHINGLES_PER_CHUNK]))
        members = np.zeros((len(sets), _SHINGLES_PER_CHUNK), np.float32)
        members[owners[part], columns[part] - first] = 1
        overlaps += members @ members.T
    return overlaps.astype(np.int64)


def cluster_similar_sets(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """For each of a bounded number of sets, the first one that exact links connect it to."""
    sizes = np.array([len(own) for own in sets])
    overlaps = _compute_intersection_sizes(sets)
    linked = similarity.reached(overlaps, sizes[:, None] + sizes) & (overlaps > 0)
    groups = np.full(len(sets), -1)
    for first in range(len(sets)):
        reached = [first] if groups[first] < 0 else []
        while len(reached):
            groups[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (groups < 0))
    return groups
