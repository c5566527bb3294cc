"""Locality-sensitive hashing (LSH) of names, using banded MinHash sketches of their character bigrams.

All bigrams have equal weight, so it does not matter where two names differ. A common word can put unrelated names
in the same bucket. Such buckets are split recursively with further bands until they are small, as in the Chosen
Path join (Christiani, Pagh and Sivertsen, 2018). This bounds the number of candidates per name regardless of tile
size, without ever dropping a name from a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.operators.signatures import (
    CandidateBatches,
    expand_pairs,
    concat_ranges,
)
from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# (bands, hashes per band) for the initial bucketing and each split. Splitting with two bands recovers pairs that
# one band would separate. Only near-identical names reach the later splits, so those use more hashes per band.
LSH_BANDS = ((40, 3), (2, 2), (2, 3), (2, 6), (1, 24))
# A bucket is oversized if it has more than this many candidate pairs per name.
PAIRS_PER_NAME = 2

_ENTRY_BATCH_SIZE = 1 << 18
_BIGRAM_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(31)
    return values


class _MinHasher:
    """Computes MinHash buckets from the names' hashed bigrams, which are stored in one flat array."""

    def __init__(self, names: pa.Array):
        text = "".join(f"^{name}$" for name in names.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self._pairs = _mix_hash(
            code_points[:-1].astype(np.uint64) << np.uint64(32) | code_points[1:]
        ).astype(np.uint32)
        self._sizes = pc.utf8_length(names).to_numpy().astype(np.int64) + 1
        self._starts = (self._sizes + 1).cumsum() - (self._sizes + 1)

    def split(
        self,
        rows: np.ndarray,
        buckets: np.ndarray,
        bands: Sequence[int],
        hashes_per_band: int,
    ) -> tuple[np.ndarray, ...]:
        """Return `rows` repeated once per band, and the sub-bucket of `buckets` that each copy hashes to."""
        seeds = np.add.outer(
            np.multiply(bands, hashes_per_band), np.arange(1, hashes_per_band + 1)
        ).astype(np.uint64)
        multipliers = _mix_hash(seeds).astype(np.uint32) | np.uint32(1)
        sub_buckets = _mix_hash(buckets + seeds[:, :1])
        for batch in np.array_split(
            np.arange(len(rows)), self._sizes[rows].sum() // _BIGRAM_BATCH_SIZE + 1
        ):
            sizes = self._sizes[rows[batch]]
            signatures = sub_buckets[:, batch]
            bigrams = self._pairs[concat_ranges(self._starts[rows[batch]], sizes)]
            offsets = sizes.cumsum() - sizes
            bigrams ^= buckets[batch].astype(np.uint32).repeat(sizes)
            for (band, _), multiplier in np.ndenumerate(multipliers):
                signatures[band] = (
                    signatures[band]
                    + np.minimum.reduceat(bigrams * multiplier, offsets)
                ) * _HASH_MULTIPLIER
            sub_buckets[:, batch] = _mix_hash(signatures)
        return rows.repeat(len(bands)), sub_buckets.T.ravel()


def find_lsh_candidates(
    index_names: pa.Array, query_names: pa.Array
) -> CandidateBatches:
    """Yield pairs of names that share a final LSH bucket, once per shared bucket.

    Splitting stops when the oversized buckets together fit within one band's pair budget, or after the last entry
    in `LSH_BANDS`. Any buckets that are still oversized are then left unsplit.
    """
    ((initial_bands, initial_hashes), *splits), num_names = LSH_BANDS, len(
        index_names
    ) + len(query_names)
    hasher = _MinHasher(pa.concat_arrays([index_names, query_names]))
    for band_batch in np.array_split(
        range(initial_bands),
        min(initial_bands, initial_bands * num_names // _ENTRY_BATCH_SIZE + 1),
    ):
        rows, buckets = hasher.split(
            np.arange(num_names),
            np.zeros(num_names, np.uint64),
            band_batch,
            initial_hashes,
        )
        for num_bands, hashes_per_band in (*splits, (0, 0)):
            bucket_ids = pa.array(buckets).dictionary_encode().indices.to_numpy()
            is_index = rows < len(index_names)
            bucket_sizes = np.bincount(bucket_ids)
            index_sizes = np.bincount(bucket_ids[is_index], minlength=len(bucket_sizes))
            pair_counts = index_sizes * (bucket_sizes - index_sizes)
            is_oversized = pair_counts > PAIRS_PER_NAME * bucket_sizes
            is_oversized &= (
                num_bands > 0
                and pair_counts[is_oversized].sum()
                > PAIRS_PER_NAME * num_names * len(band_batch) / initial_bands
            )
            index_sizes[is_oversized | (pair_counts == 0)] = 0
            is_final = index_sizes[bucket_ids] > 0
            index_entries = np.flatnonzero(is_final & is_index)
            query_entries = np.flatnonzero(is_final & ~is_index)
            starts = index_sizes.cumsum() - index_sizes
            query_buckets = bucket_ids[query_entries]
            index_rows = rows[index_entries[bucket_ids[index_entries].argsort()]]
            yield from expand_pairs(
                index_rows,
                starts[query_buckets],
                index_sizes[query_buckets],
                rows[query_entries] - len(index_names),
            )
            if not is_oversized.any():
                break
            rows, buckets = hasher.split(
                rows[is_oversized[bucket_ids]],
                buckets[is_oversized[bucket_ids]],
                range(num_bands),
                hashes_per_band,
            )
