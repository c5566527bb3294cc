"""Candidate generation, pruning and scoring within one tile of the similarity join.

Character counts and then the longest common subsequence give an upper bound on each pair's score. A pair is scored
only if that bound exceeds the threshold and the pair can still affect the caller's result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.functions.similarity import score_above
from tallybrook.operators.signatures import (
    CandidateBatches,
    find_signature_candidates,
    concat_ranges,
)
from tallybrook.operators.sketches import find_lsh_candidates
from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The row indices of two names within their tile, and their score or an upper bound on it.
PAIR_DTYPE = np.dtype(
    [("probe", np.int32), ("target", np.int32), ("score", np.float64)]
)

# Character counts are unary-encoded in two 64-bit words, in lanes of these widths. Other characters are not counted.
_LANE_BITS_BY_CHAR = dict.fromkeys(string.ascii_lowercase + " ", 4) | dict.fromkeys(
    string.digits, 2
)
_LANE_BITS = np.array([0, *_LANE_BITS_BY_CHAR.values()])
_LANE_OFFSETS = _LANE_BITS.cumsum() - _LANE_BITS
_ASCII_SIZE = 128
_LANE_BY_CODE = np.array(
    ["".join(_LANE_BITS_BY_CHAR).find(chr(code)) + 1 for code in range(_ASCII_SIZE)]
)
_WORD_BITS = 64

_ROW_BATCH_SIZE = 1 << 14
_CANDIDATE_BATCH_SIZE = 1 << 21


class _EncodedNames:
    """Names as arrays: `texts`, `lengths`, packed character counts (`letters`) and encoded prefixes (`heads`)."""

    def __init__(self, names: pa.Array):
        self.texts = names.to_numpy(zero_copy_only=False)
        self.lengths = pc.utf8_length(names).to_numpy()
        self.letters = np.zeros((2, len(names)), np.uint64)
        self.heads = np.zeros(
            (min(self.lengths.max(), _WORD_BITS), len(names)), np.uint8
        )
        for start in range(0, len(names), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            codes = np.frombuffer("".join(self.texts[batch]).encode("utf-32-le"), "<u4")
            lengths = self.lengths[batch]
            rows = np.arange(len(lengths)).repeat(lengths)
            positions = concat_ranges(0, lengths)
            lanes = rows * len(_LANE_BITS) + _LANE_BY_CODE.take(codes, mode="clip")
            counts = np.bincount(
                lanes, minlength=len(lengths) * len(_LANE_BITS)
            ).reshape(len(lengths), -1)
            unary = (
                (1 << np.minimum(counts, _LANE_BITS)) - 1
            ) << _LANE_OFFSETS % _WORD_BITS
            self.letters[:, batch] = np.bitwise_or.reduceat(
                unary, _LANE_OFFSETS.searchsorted([0, _WORD_BITS]), axis=1
            ).T
            # Collisions between character codes are safe: they can only raise the upper bound.
            in_prefix = positions < _WORD_BITS
            self.heads[positions[in_prefix], start + rows[in_prefix]] = (
                codes[in_prefix] % _ASCII_SIZE + 1
            )


def _lcs_upper_bound(
    index: _EncodedNames,
    query: _EncodedNames,
    index_rows: np.ndarray,
    query_rows: np.ndarray,
) -> np.ndarray:
    """Return each pair's longest common subsequence length (Hyyrö, 2004), or an upper bound past 64 characters."""
    unique_rows, inverse = np.unique(query_rows, return_inverse=True)
    index_lengths = index.lengths[index_rows]
    query_lengths = query.lengths[query_rows]
    match_masks = np.zeros((len(unique_rows), _ASCII_SIZE + 1), np.uint64)
    for position, codes in enumerate(query.heads[: query_lengths.max()]):
        match_masks[np.arange(len(unique_rows)), codes[unique_rows]] |= np.uint64(
            1 << position
        )
    match_masks[:, 0] = 0
    unmatched = np.full(len(index_rows), ~np.uint64(0))
    mask_offsets = inverse * (_ASCII_SIZE + 1)
    for codes in index.heads[: index_lengths.max()]:
        matches = unmatched & match_masks.take(mask_offsets + codes.take(index_rows))
        unmatched = (unmatched + matches) | (unmatched - matches)
    excess_length = (np.maximum(index_lengths, query_lengths) - _WORD_BITS).clip(0)
    return np.minimum(
        np.bitwise_count(~unmatched) + excess_length,
        np.minimum(index_lengths, query_lengths),
    )


class Tile:
    """A block of probe and target rows. The first of the two `sides` is indexed, and the second queries that index."""

    def __init__(self, sides: dict[str, pa.RecordBatch], threshold: float, lossy: bool):
        self.sides = sides
        self._threshold = threshold
        self._lossy = lossy
        self._names = {side: _EncodedNames(rows[side]) for side, rows in sides.items()}

    def _pairs(
        self, index_rows: np.ndarray, query_rows: np.ndarray, scores: np.ndarray | float
    ) -> np.ndarray:
        pairs = np.empty(len(index_rows), PAIR_DTYPE)
        for field, values in zip(
            (*self.sides, "score"), (index_rows, query_rows, scores)
        ):
            pairs[field] = values
        return pairs

    def _met(self) -> CandidateBatches:
        names = [rows[side] for side, rows in self.sides.items()]
        return (
            find_lsh_candidates(*names)
            if self._lossy
            else find_signature_candidates(*names, Fraction(str(self._threshold)))
        )

    def _alike_in_letters(self) -> Iterator[np.ndarray]:
        """Yield batches of pairs that pass the character count filter, each packed into one integer.

        Every bit that differs between two names' counts implies an unmatched character.
        """
        (index, query), buffer, num_buffered = self._names.values(), [], 0
        for index_rows, query_rows in self._met():
            index_rows = index_rows.astype(np.int64)
            low, high = (
                np.bitwise_count(a.take(index_rows) ^ b.take(query_rows))
                for a, b in zip(index.letters, query.letters)
            )
            total_length = index.lengths.take(index_rows) + query.lengths.take(
                query_rows
            )
            passing = np.flatnonzero(
                total_length - (low + high) >= self._threshold * total_length
            )
            buffer.append(query_rows[passing] << 32 | index_rows[passing])
            # LSH buckets can repeat a pair in later batches, so lossy mode buffers until the end to deduplicate.
            if (num_buffered := num_buffered + len(passing)) >= _CANDIDATE_BATCH_SIZE:
                buffer, num_buffered = [_sorted_unique(buffer)], 0
                if not self._lossy:
                    yield buffer.pop()
        if buffer:
            yield _sorted_unique(buffer)

    def _bounded(self, packed_pairs: np.ndarray) -> np.ndarray:
        (index, query), index_rows, query_rows = (
            self._names.values(),
            packed_pairs & 0xFFFFFFFF,
            packed_pairs >> 32,
        )
        total_length = index.lengths[index_rows] + query.lengths[query_rows]
        lcs = _lcs_upper_bound(index, query, index_rows, query_rows)
        bounds = np.divide(
            2 * lcs,
            total_length,
            out=np.ones(len(total_length)),
            where=total_length > 0,
        )
        passing = bounds > self._threshold
        return self._pairs(index_rows[passing], query_rows[passing], bounds[passing])

    def meetings(self) -> Iterator[np.ndarray]:
        """Yield batches of all raw candidate pairs, without pruning or deduplication."""
        return (
            self._pairs(index_rows, query_rows, 1.0)
            for index_rows, query_rows in self._met()
        )

    def candidates(self) -> Iterator[np.ndarray]:
        """Yield batches of distinct pairs whose upper bound exceeds the threshold."""
        for packed_pairs in filter(len, self._alike_in_letters()):
            batches = np.array_split(
                packed_pairs, len(packed_pairs) // _ROW_BATCH_SIZE + 1
            )
            yield np.concatenate([self._bounded(batch) for batch in batches])

    def score(self, probe: int, target: int) -> float | None:
        return score_above(
            self._names["probe"].texts[probe],
            self._names["target"].texts[target],
            self._threshold,
        )

    def similar(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that score above the threshold, with their exact scores."""
        pairs = pairs.copy()
        pairs["score"] = [
            self.score(probe, target) or 0 for probe, target, _ in pairs.tolist()
        ]
        return pairs[pairs["score"] > 0]


def _sorted_unique(batches: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(batches))
    return values[np.diff(values, prepend=-1) != 0]


def _ranks(pairs: np.ndarray) -> np.ndarray:
    """Return each pair's zero-based rank within its probe. `pairs` must be sorted by probe."""
    return concat_ranges(0, np.bincount(pairs["probe"]))


def all_similar(tile: Tile) -> Iterator[np.ndarray]:
    return map(tile.similar, tile.candidates())


def closest(tile: Tile, count: int, order: str) -> Iterator[np.ndarray]:
    """Yield the top `count` pairs per probe, ranked by score and then by the target's `order` column.

    Targets with a null `order` can be returned but do not count towards the limit. Candidates are scored in
    descending order of their upper bound, so most are pruned without being scored.
    """
    order_values = tile.sides["target"][order]
    target_ranks = pc.rank(order_values).to_numpy()
    is_counted = order_values.is_valid().to_numpy(zero_copy_only=False)
    top_pairs = np.empty(0, PAIR_DTYPE)
    cutoffs = np.zeros(len(tile.sides["probe"]), PAIR_DTYPE)

    def sort_pairs(pairs: np.ndarray) -> np.ndarray:
        return pairs[
            np.lexsort((target_ranks[pairs["target"]], -pairs["score"], pairs["probe"]))
        ]

    def prune(pairs: np.ndarray) -> np.ndarray:
        cutoff = cutoffs[pairs["probe"]]
        wins_tie = target_ranks[pairs["target"]] <= target_ranks[cutoff["target"]]
        return pairs[
            np.where(
                pairs["score"] == cutoff["score"],
                wins_tie,
                pairs["score"] > cutoff["score"],
            )
        ]

    for candidates in tile.candidates():
        pending = sort_pairs(prune(candidates))
        batch_size = max(count, 1)
        while len(pending):
            in_batch = _ranks(pending) < batch_size
            top_pairs = sort_pairs(
                np.concatenate([top_pairs, tile.similar(pending[in_batch])])
            )
            counted = top_pairs[is_counted[top_pairs["target"]]]
            new_cutoffs = counted[_ranks(counted) == count - 1]
            cutoffs[new_cutoffs["probe"]] = new_cutoffs
            top_pairs = prune(top_pairs)
            pending = prune(pending[~in_batch])
            batch_size = 2 * batch_size
    yield top_pairs


def linking(tile: Tile) -> Iterator[np.ndarray]:
    """Yield a spanning forest over the probe and target clusters, using similar pairs with probe `a` < target `b`."""
    probes = tile.sides["probe"]
    targets = tile.sides["target"]
    a, b = (
        column.to_numpy(zero_copy_only=False) for column in (probes["a"], targets["b"])
    )
    probe_clusters = probes["probe_family"].to_pylist()
    target_clusters = targets["target_family"].to_pylist()
    parent: dict[int, int] = {}

    def find_root(cluster: int) -> int:
        while (parent_cluster := parent.get(cluster, cluster)) != cluster:
            parent[cluster] = parent.get(parent_cluster, parent_cluster)
            cluster = parent[cluster]
        return cluster

    for candidates in tile.candidates():
        edges = []
        for probe, target, _ in candidates[
            a[candidates["probe"]] < b[candidates["target"]]
        ].tolist():
            probe_root = find_root(probe_clusters[probe])
            target_root = find_root(target_clusters[target])
            if probe_root != target_root and (score := tile.score(probe, target)):
                parent[probe_root] = target_root
                edges.append((probe, target, score))
        yield np.array(edges, PAIR_DTYPE)
