"""Smith-Waterman local alignment of two sequences of words (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

_START_BITS = 32


class Alignment(NamedTuple):
    """The best alignment score and its word range [start, end) in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end, then shortest length.

    Only one row of the scoring matrix is kept in memory. Each cell packs its score into the high
    bits and its alignment's start position into the low bits, so taking a maximum also propagates
    the start. Gaps within a row reduce to a cumulative maximum once their cost is added back.
    """
    match, mismatch, gap = (
        score << _START_BITS for score in (MATCH_SCORE, MISMATCH_SCORE, GAP_SCORE)
    )
    initial_row = np.arange(len(passage) + 1)
    gap_costs = -gap * initial_row
    row, best = initial_row, initial_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        row = np.maximum(row + gap, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int((best >> _START_BITS).argmax())
    return Alignment(*divmod(int(best[end]), 1 << _START_BITS), end)
