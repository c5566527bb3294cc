"""Shingle sets, MinHash signatures and LSH banding.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each bin.
Optimal densification (Shrivastava, 2017) fills the bins that a short text leaves empty.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

from tallybrook.llm.arrays import (
    HASH_MULTIPLIER,
    to_bytes_and_offsets,
    lower_ascii,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    sort_within_segments,
)
from tallybrook.llm.words import hash_spans, shingles, find_word_spans

BIN_BITS = 8
BINS = 1 << BIN_BITS


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text and their offsets, ignoring ASCII case."""
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends, offsets = find_word_spans(data, offsets)
    hashes, offsets = shingles(
        hash_spans(lower_ascii(data), starts, ends), offsets, width
    )
    hashes = sort_within_segments(hashes, offsets)
    is_distinct = is_run_start(hashes, offsets_to_segment_ids(offsets))
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _bin_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BIN_BITS)).view(np.int64)


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of `BINS` values for each set.

    The probability that two signatures match in a bin equals the Jaccard similarity of their sets.
    """
    flat_indices = offsets_to_segment_ids(offsets) * BINS + _bin_index(hashes)
    is_bin_min = is_run_start(flat_indices)
    values = np.zeros((len(offsets) - 1) * BINS, np.uint64)
    is_filled = np.zeros(len(values), bool)
    values[flat_indices[is_bin_min]], is_filled[flat_indices[is_bin_min]] = (
        hashes[is_bin_min],
        True,
    )

    # Densify: each empty bin copies the first filled bin in its own probe sequence, which is the same for every text.
    empty_indices = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, BINS))
    for attempt in count(1):
        if not len(empty_indices):
            return values.reshape(-1, BINS)
        bins = empty_indices & (BINS - 1)
        probe_indices = (
            empty_indices
            - bins
            + _bin_index(mix64(np.arange(BINS) + attempt * BINS))[bins]
        )
        found = is_filled[probe_indices]
        values[empty_indices[found]] = values[probe_indices[found]]
        empty_indices = empty_indices[~found]


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width (in bins) whose false negative rate at `similarity` is at most `miss_rate`."""
    widths = (
        width
        for width in range(1, BINS + 1)
        if (1 - similarity**width) ** (BINS // width) <= miss_rate
    )
    return max(widths, default=1)


def compute_band_buckets(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return an LSH bucket for each signature and band of `width` bins, by hashing the band's index and values."""
    num_bands = BINS // width
    buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for position in range(width):
        buckets = (
            buckets * HASH_MULTIPLIER
            + signatures[:, position * num_bands : (position + 1) * num_bands]
        )
    return mix64(buckets).view(np.int64)
