"""Split texts into passages using minimizers (Roberts et al., 2004), so that identical windows can be co-located.

A window is a fixed-length byte string. Its anchor is the minimum hash of its shorter substrings, and so depends
only on the window's content. A passage is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallybrook.llm.arrays import HASH_MULTIPLIER, is_run_start, sliding_byte_view

# Windows per chunk, chosen so that their hashes fit in the CPU cache and their indices fit in 16 bits.
_CHUNK_SIZE = 1 << 15
_INDEX_MASK = np.uint64(0xFFFF)
WINDOW_LENGTHS = range(8, _CHUNK_SIZE)
# The anchor never changes in periodic text, so passages are split after roughly this many windows.
_MAX_RUN_LENGTH = 256


class Passages(NamedTuple):
    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    # Number of distinct anchor positions in each passage. Identical windows never share an anchor position.
    places: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    block_hashes = sliding_byte_view(data, "<u8") * HASH_MULTIPLIER
    block_hashes ^= block_hashes >> np.uint64(32)
    hashes = np.ones(len(data) - length + 1, np.uint64)
    for offset in range(0, length, 8):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_passages(
    data: np.ndarray, offsets: np.ndarray, window_length: int
) -> Passages:
    """Return the passages of all texts, in order. Each `window_length`-byte window of a text is in exactly one."""
    anchor_length = 8 * max(1, window_length // 24)
    boundaries = np.union1d(offsets, offsets - window_length + 1)
    results = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - window_length + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_length - 1],
            anchor_length,
        )
        indexed_hashes = hashes & ~_INDEX_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(indexed_hashes, window_length - anchor_length + 1)
        is_start = is_run_start(minimizers)
        is_start[
            boundaries[
                slice(
                    *boundaries.searchsorted(
                        [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True

        local_starts = np.flatnonzero(is_start)
        anchors = hashes[minimizers[local_starts] & _INDEX_MASK].view(np.int64)
        starts = chunk_start + local_starts
        window_counts = np.diff(local_starts, append=len(minimizers))
        text_ends = offsets[offsets.searchsorted(starts, "right")]
        in_bounds = starts + window_length <= text_ends
        anchors = anchors[in_bounds]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]

        runs = np.flatnonzero(
            is_run_start(anchors, text_ends[in_bounds], starts // _MAX_RUN_LENGTH)
        )
        results.append(
            [
                anchors[runs],
                starts[runs],
                np.add.reduceat(window_counts, runs),
                np.diff(runs, append=len(starts)),
            ]
        )
    return Passages(*np.concatenate(results, axis=1))
