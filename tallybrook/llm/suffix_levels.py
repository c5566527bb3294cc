"""Incremental suffix arrays for detecting duplicate suffixes, using the logarithmic method (Bentley and Saxe, 1980)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

from tallybrook.llm.arrays import is_run_start, sliding_byte_view

_SCAN_BLOCK = 4096


class SuffixLevels:
    """Suffix arrays over a single text, with suffixes compared on their first `length` bytes.

    Each level is an array of positions sorted by suffix. No two levels have the same size when rounded
    to a power of two, so there are O(log n) levels and each suffix is merged O(log n) times.
    """

    def __init__(
        self, text: np.ndarray, length: int, levels: Sequence[np.ndarray] = ()
    ):
        self._suffixes = sliding_byte_view(text, f"S{length}")
        self.levels = list(levels)

    def _merge_scan(
        self, suffixes: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion index in `level` of each of the sorted `suffixes`, and whether it is already present.

        Both inputs are scanned in a single sequential pass, one block of the level at a time.
        """
        indices = np.full(len(suffixes), len(level))
        found = np.zeros(len(suffixes), bool)
        cursor = 0
        for block_start in range(0, len(level), _SCAN_BLOCK):
            block = self._suffixes[level[block_start : block_start + _SCAN_BLOCK]]
            span = slice(
                cursor, cursor := suffixes.searchsorted(block[-1:], "right")[0]
            )
            block_indices = block.searchsorted(suffixes[span])
            indices[span], found[span] = (
                block_start + block_indices,
                block[block_indices] == suffixes[span],
            )
        return indices, found

    def _scan_batch(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's suffix array, its sorted suffixes, and a mask of the suffixes found in any level."""
        suffix_array = positions[self._suffixes[positions].argsort(kind="stable")]
        suffixes = self._suffixes[suffix_array]
        found = np.zeros(len(positions), bool)
        for level in self.levels:
            found |= self._merge_scan(suffixes, level)[1]
        return suffix_array, suffixes, found

    def _merge(self, newer: np.ndarray, older: np.ndarray) -> np.ndarray:
        return np.insert(
            older, self._merge_scan(self._suffixes[newer], older)[0], newer
        )

    def known(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions whose suffix is already indexed, without inserting the batch."""
        suffix_array, _, found = self._scan_batch(positions)
        return suffix_array[found]

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Insert a batch of positions, ordered earliest first, and return those that duplicate an earlier suffix."""
        suffix_array, suffixes, found = self._scan_batch(positions)
        is_new = is_run_start(suffixes) & ~found
        merged = suffix_array[is_new]
        while (
            self.levels
            and len(self.levels[-1]).bit_length() <= len(merged).bit_length()
        ):
            merged = self._merge(merged, self.levels.pop())
        self.levels.append(merged)
        return suffix_array[~is_new]

    def as_one(self) -> np.ndarray:
        """Return all levels merged into a single suffix array."""
        return reduce(self._merge, reversed(self.levels), np.empty(0, np.int64))
