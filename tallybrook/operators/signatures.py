"""Candidate pair generation within a tile, using signatures that any two similar names must share.

Two names of given lengths need a known number of matching characters to pass the threshold, which limits
how many can be unmatched in each; the total is the pair's *slack*. Pairs with little slack are found through
the rarest `segments` of the query name, and long pairs through its rarest `chunks`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.operators.chunks import chunk_index_signatures, chunk_query_signatures
from tallybrook.operators.segments import (
    segment_index_signatures,
    build_count_sketch,
    segment_query_signatures,
)
from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NAME_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 17

# Batches of candidate pairs, as parallel arrays of index-side and query-side row numbers.
CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())


def expand_pairs(
    index_rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    query_rows: np.ndarray,
) -> CandidateBatches:
    """Pair each of the ascending `query_rows` with its slice of `index_rows`. A query row never spans batches."""
    offsets = sizes.cumsum() - sizes
    batch_ids = offsets[query_rows.searchsorted(query_rows)] // _PAIR_BATCH_SIZE
    for begin, end in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(query_rows)]
    ):
        yield index_rows[
            concat_ranges(starts[begin:end], sizes[begin:end])
        ], query_rows[begin:end].repeat(sizes[begin:end])


def _iter_signature_batches(
    names: pa.Array, signature_func: Callable[[pa.Array], list[pa.Array]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of signatures, along with the row number of each signature's name."""
    for offset in range(0, len(names), _NAME_BATCH_SIZE):
        list_arrays = signature_func(names.slice(offset, _NAME_BATCH_SIZE))
        rows = np.concatenate(
            [array.value_parent_indices() for array in list_arrays]
        ).astype(np.int64)
        yield np.concatenate([array.flatten() for array in list_arrays]), offset + rows


def _build_inverted_index(
    names: pa.Array, threshold: Fraction, max_query_length: int, row_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct signatures (without their top `row_bits` bits), posting list offsets and posting rows."""
    signature_batches = _iter_signature_batches(
        names,
        lambda batch: [
            segment_index_signatures(batch, threshold),
            chunk_index_signatures(batch, threshold, max_query_length),
        ],
    )
    entries = np.concatenate(
        [signatures << row_bits | rows for signatures, rows in signature_batches]
    )
    entries.sort()
    rows = entries.astype(np.int32) & ((1 << row_bits) - 1)
    entries >>= row_bits
    starts = np.flatnonzero(np.append(len(entries) > 0, entries[1:] != entries[:-1]))
    return entries[starts], starts, rows


def find_signature_candidates(
    index_names: pa.Array, query_names: pa.Array, threshold: Fraction
) -> CandidateBatches:
    """Yield pairs of names that share a signature, once per shared signature. There are no false negatives."""
    lengths = pc.unique(pc.utf8_length(index_names)).to_pylist()
    row_bits = len(index_names).bit_length()
    keys, starts, index_rows = _build_inverted_index(
        index_names, threshold, pc.max(pc.utf8_length(query_names)).as_py(), row_bits
    )
    if not len(keys):
        return
    sizes = np.diff(starts, append=len(index_rows))
    counters = build_count_sketch(keys, sizes)

    def select_rarest_signatures(names: pa.Array) -> list[pa.Array]:
        return [
            segment_query_signatures(names, threshold, counters, lengths),
            chunk_query_signatures(names, threshold, counters),
        ]

    for signatures, query_rows in _iter_signature_batches(
        query_names, select_rarest_signatures
    ):
        query_keys = signatures << row_bits >> row_bits
        positions = keys.searchsorted(query_keys).clip(max=len(keys) - 1)
        hits = np.flatnonzero(keys[positions] == query_keys)
        hits = hits[query_rows[hits].argsort(kind="stable")]
        yield from expand_pairs(
            index_rows,
            starts[positions[hits]],
            sizes[positions[hits]],
            query_rows[hits],
        )
