"""Exact top-k inner product search within one shard, using block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension is treated as a term. Weights may be negative, so blocks store per-term minima as well as maxima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallybrook.llm.arrays import is_run_start

NO_SCORE = -np.iinfo(np.int64).max
# Scores that overflow int64 saturate at plus or minus this value.
OVERFLOW = np.iinfo(np.int64).max - 1


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return `float` (fastest to multiply) if all sums stay below 2^53 and are thus exact, otherwise `object`."""
    query_max, vector_max = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, vectors)
    )
    return float if query_max * vector_max * queries.shape[1] < 2**53 else object


def _clip_to_scores(products: np.ndarray) -> np.ndarray:
    return products.clip(-OVERFLOW, OVERFLOW).astype(np.int64)


def score_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Return the score upper bound for each (query, vector range), given each range's per-term maxima and minima."""
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    extrema = np.hstack([maxima, minima])
    dtype = _select_exact_dtype(weights, extrema)
    return _clip_to_scores(weights.astype(dtype) @ extrema.T.astype(dtype))


def _iter_candidate_blocks(
    bounds: np.ndarray, kth_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (block, query indices) until every query's remaining upper bounds are below its kth score.

    The caller raises `kth_scores` in place while iterating. Each query visits blocks by descending bound, in rounds
    that double in size. Queries that reach a block in the same round are batched, so that one matrix multiplication
    replaces many small ones.
    """
    order = np.argsort(-bounds, axis=1, kind="stable")
    n_visited = 0
    while True:
        round_blocks = order[:, n_visited : (n_visited := 2 * n_visited + 1)]
        queries, steps = np.nonzero(
            np.take_along_axis(bounds, round_blocks, 1) >= kth_scores[:, None]
        )
        if not len(queries):
            return
        by_block = round_blocks[queries, steps].argsort()
        queries, blocks = queries[by_block], round_blocks[queries, steps][by_block]
        run_starts = np.flatnonzero(is_run_start(blocks))
        for block, query_indices in zip(
            blocks[run_starts], np.split(queries, run_starts[1:])
        ):
            yield block, query_indices[
                bounds[query_indices, block] >= kth_scores[query_indices]
            ]


class BlockIndex:
    """Block-max index over integer vectors with ascending `ids`, split into contiguous blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self._ids = ids
        self._forward = vectors
        self._block_size = block_size
        block_starts = np.arange(0, len(ids), block_size)
        self._maxima = np.maximum.reduceat(vectors, block_starts)
        self._minima = np.minimum.reduceat(vectors, block_starts)
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | int = NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores for each query, excluding self-matches. Unused slots hold `NO_SCORE`.

        `floors` gives each query's minimum score (its kth score from another search); lower scores are pruned.
        """
        bounds = score_bounds(queries, self._maxima, self._minima)
        dtype = _select_exact_dtype(queries, self._forward)
        queries = queries.astype(dtype)
        vectors = self._forward.astype(dtype)
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        kth_scores = np.full(len(queries), floors)
        for block, query_indices in _iter_candidate_blocks(bounds, kth_scores):
            self.blocks_scored += len(query_indices)
            rows = slice(block * self._block_size, (block + 1) * self._block_size)
            scores = _clip_to_scores(queries[query_indices] @ vectors[rows].T)
            scores[query_ids[query_indices, None] == self._ids[rows]] = NO_SCORE
            can_improve = scores.max(axis=1) >= kth_scores[query_indices]
            query_indices = query_indices[can_improve]
            scores = np.hstack([best_scores[query_indices], scores[can_improve]])
            ids = np.hstack(
                [
                    best_ids[query_indices],
                    np.tile(self._ids[rows], (len(query_indices), 1)),
                ]
            )
            top_k = np.lexsort((ids, -scores))[:, :k]
            best_ids[query_indices], best_scores[query_indices] = np.take_along_axis(
                ids, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
            kth_scores[query_indices] = np.maximum(
                kth_scores[query_indices], best_scores[query_indices, -1]
            )
        return best_ids, np.where(
            best_scores >= kth_scores[:, None], best_scores, NO_SCORE
        )
