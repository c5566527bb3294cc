"""Vectorized 64-bit hashing of words and word shingles. Words are separated by ASCII whitespace."""

from __future__ import annotations

import numpy as np

from tallybrook.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    ranges,
)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte positions of each word, and each text's offset into those arrays."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty span, reading eight bytes at a time."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * ranges(0, chunk_counts)
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = sliding_byte_view(np.append(data, np.zeros(7, np.uint8)), "<u8")[
        chunk_starts
    ]
    chunks <<= 8 * (8 - np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining * HASH_MULTIPLIER),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's shingles of `width` words.

    A non-empty text with fewer words yields a single shingle of all its words.
    """
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = words
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        hashes[ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
