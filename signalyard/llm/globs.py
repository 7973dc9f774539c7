"""Match batches of texts against multiple glob patterns using bit-parallel Shift-And.

Each pattern uses a contiguous range of bits: one start state plus one state per character to match.
A set bit means the text read so far matches that pattern prefix (Baeza-Yates and Gonnet, 1992).
The ranges are packed into 64-bit words, so one shift and two masks advance every pattern.
"""

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Number of 64-bit state words processed per block, sized to fit in the CPU cache.
_WORDS_PER_BLOCK = 2**16

_TOKEN = re.compile(r"\[[^\]]+\]|.", re.DOTALL)
_RANGE = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def _parse_code_point_ranges(token: str) -> list[tuple[int, int]]:
    """Return the half-open code point ranges matched by a pattern token."""
    if token == "?":
        return [(0, sys.maxunicode + 1)]
    members = token[1:-1] or token
    return [(ord(low), ord(high or low) + 1) for low, high in _RANGE.findall(members)]


def _state_bitmask(state: int | np.ndarray) -> np.ndarray:
    return np.uint64(1) << np.asarray(state % 64, np.uint64)


@dataclass(frozen=True)
class GlobAutomaton:
    """Compiled globs: ``*`` matches any sequence, ``?`` any character and ``[a-z_]`` one of a set."""

    class_edges: np.ndarray
    entered_by_class: np.ndarray
    starts: np.ndarray
    loops: np.ndarray
    final_states: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> "GlobAutomaton":
        """Compile the patterns, with one transition bitmask per character equivalence class."""
        start_states, loop_states, final_states, transitions, state = [], [], [], [], 0
        for pattern in patterns:
            start_states.append(state)
            for token in _TOKEN.findall(pattern):
                if token == "*":
                    loop_states.append(state)
                else:
                    state += 1
                    transitions += [
                        (state, low, high)
                        for low, high in _parse_code_point_ranges(token)
                    ]
            final_states.append(state)
            state += 1
        num_words = state // 64 + 1
        edges = np.unique(
            [0, *(bound for _, *bounds in transitions for bound in bounds)]
        )
        class_masks = np.zeros((len(edges), num_words), np.uint64)
        for target, *bounds in transitions:
            class_masks[
                slice(*edges.searchsorted(bounds)), target // 64
            ] |= _state_bitmask(target)

        def to_mask(states: list[int]) -> np.ndarray:
            bits = np.isin(np.arange(num_words * 64), states)
            return np.packbits(bits, bitorder="little").view("<u8")

        return cls(
            edges,
            class_masks,
            to_mask(start_states),
            to_mask(loop_states),
            np.array(final_states, np.int64),
        )

    def _run(self, texts: list[str]) -> np.ndarray:
        """Return the states after each text. Pass texts longest first so active rows form a prefix."""
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        char_classes = self.class_edges.searchsorted(code_points, "right") - 1
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self.starts, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            current = states[:num_active]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            shifted &= self.entered_by_class[
                char_classes[offsets[:num_active] + position]
            ]
            current &= self.loops
            current |= shifted
        return states

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none does."""
        pattern_indices = np.full(len(texts), -1, np.int32)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(_WORDS_PER_BLOCK // len(self.starts), 1)
        for start in range(0, len(texts) if len(self.final_states) else 0, batch_size):
            rows = longest_first[start : start + batch_size]
            states = self._run([texts[row] for row in rows])
            matched = (
                states[:, self.final_states // 64] & _state_bitmask(self.final_states)
                != 0
            )
            pattern_indices[rows] = np.where(
                matched.any(axis=1), matched.argmax(axis=1), -1
            )
        return pattern_indices
