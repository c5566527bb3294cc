"""Byte-pair merging using a bucket queue keyed by merge rank.

All pre-tokens in a batch share one linked list and one queue, so each step merges all pairs of the lowest
rank at once. The cost scales with the total number of bytes, regardless of the length of any single pre-token.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallybrook.llm.arrays import lengths_to_offsets, is_run_start


class RankQueue:
    """Bucket priority queue of positions, keyed by rank.

    A hierarchical bitmap of 64-bit words tracks the non-empty buckets, and find-first-set locates the lowest.
    """

    def __init__(self, num_ranks: int):
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks beyond the queue's range."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        run_starts = is_run_start(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], None]
        ):
            if rank < self._ranks:
                if rank not in self._buckets:
                    self._open(rank)
                self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        word_idx = rank
        for words in self._levels:
            word_idx //= 64
            words[word_idx] &= words[word_idx] - 1
            if words[word_idx]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def _select_non_overlapping_pairs(
    pairs: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other pair in each chain of overlapping pairs (as in 'aaaa'), starting with the first."""
    overlaps = next_pos[pairs[:-1]] == pairs[1:]
    if not overlaps.any():
        return pairs
    indices = np.arange(len(pairs))
    chain_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return pairs[(indices - chain_start) % 2 == 0]


def merge_pairs(
    tokens: np.ndarray, offsets: np.ndarray, pair_ranks: Callable, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent tokens within each non-empty segment of `tokens`, lowest rank first, then leftmost first.

    `pair_ranks(left, right)` returns the pair's rank, which is also the merged token id, or `sentinel` if the pair
    cannot be merged. `sentinel` must be greater than every token id. Returns the remaining tokens and their offsets.
    """
    sentinel_pos = len(tokens)
    tokens = np.append(tokens, sentinel).astype(np.int64)
    positions = np.arange(sentinel_pos + 1)
    prev_pos = positions - 1
    next_pos = np.minimum(positions + 1, sentinel_pos)
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = sentinel_pos
    rank_at = pair_ranks(tokens, tokens[next_pos])
    queue = RankQueue(sentinel)
    queue.push(rank_at, positions)
    while queue:
        rank, entries = queue.pop()
        # An entry is stale if an adjacent merge has changed its pair since it was queued.
        pairs = entries[rank_at[entries] == rank]
        if not len(pairs):
            continue
        pairs.sort()
        merge_pos = _select_non_overlapping_pairs(pairs, next_pos)
        left, right = prev_pos[merge_pos], next_pos[next_pos[merge_pos]]
        left_tokens = tokens[left]
        adjacent = (right[:-1] == merge_pos[1:]).nonzero()[0]
        left[adjacent + 1], left_tokens[adjacent + 1] = merge_pos[adjacent], rank
        left_ranks, right_ranks = pair_ranks(left_tokens, rank), pair_ranks(
            rank, tokens[right]
        )

        # A merge can create a lower-rank pair, which takes priority, so requeue the merges to its right.
        if len(preempting := (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]):
            deferred = pairs[pairs > merge_pos[preempting[0]]]
            queue.push(rank_at[deferred], deferred)
            merge_pos, left, right, left_ranks, right_ranks = (
                values[: preempting[0] + 1]
                for values in (merge_pos, left, right, left_ranks, right_ranks)
            )

        removed_pos = next_pos[merge_pos]
        tokens[removed_pos] = rank_at[removed_pos] = sentinel
        tokens[merge_pos], next_pos[merge_pos], prev_pos[right] = rank, right, merge_pos
        rank_at[merge_pos] = right_ranks
        rank_at[left] = left_ranks
        changed = np.concatenate([left, merge_pos])
        if len(adjacent):
            changed = np.unique(changed)
        queue.push(rank_at[changed], changed)
    keep_mask = tokens != sentinel
    return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]
