"""Segment signatures for similarity joins, selected by their frequency on the index side.

Two similar names have a common subsequence of known length, plus `slack` unmatched characters. Segments are placed
along that subsequence, overlapping by at most one character. One unmatched character breaks a plain segment, while
a tolerant segment takes two. If breaking every segment would take more than the slack, then by the pigeonhole
argument of Pass-Join (Li, Deng, Wang and Feng, 2011) at least one segment matches at a known position: the number
of unmatched characters before it equals the number needed to break the earlier segments.

This holds for any placement of the segments. The index side therefore emits and counts all of its short substrings,
and dynamic programming selects the segments with the fewest candidates for each query name (the seed selection of
Xin et al., 2016). A common word then falls in at most one segment, and substrings absent from the index are never
queried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Segment kinds as (length, strength), where strength is the number of unmatched characters needed to break one.
PLAIN = ((2, 1), (3, 1), (4, 1))
TOLERANT = ((3, 2), (4, 2))
# Tolerant segments query more substrings, but rarer ones. They are tried only when plain segments produce more
# candidates than this, because selecting them takes longer than filtering out that many candidates.
CANDIDATE_BUDGET = 1000
# Above this slack (names of about 55 characters or more), there are too many possible segment positions.
MAX_SEGMENTED_SLACK = 16

# Maximum number of one-byte hashed counters in the count sketch. Collisions and rounding only overestimate and
# never give zero, so they can add work but cannot lose a match.
MAX_COUNTERS = 1 << 24
_COUNTERS_PER_STRING = 16
_COUNT_LOG_BASE = 1.1
_DECODED_COUNTS = np.append(0, _COUNT_LOG_BASE ** np.arange(255)).astype(np.float32)

# A shape lists a substring's character offsets: contiguous, or with one gap where a tolerant segment allows it.
_SHAPES = [tuple(range(length)) for length, _ in PLAIN] + [
    (*range(gap), *range(gap + 1, length + 1))
    for length, _ in TOLERANT
    for gap in range(1, length)
]
_SHAPE_HASH_STEP = 0x1B873593
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHAR_BATCH_SIZE = 4096

# Signatures and, for each one, the index of its name within the batch.
_SignatureBatch = tuple[np.ndarray, np.ndarray]


def estimate_counts(signatures: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return an upper bound on the number of indexed names that have each signature."""
    return _DECODED_COUNTS.take(counters.take(signatures & (len(counters) - 1)))


def hash_substrings(
    code_points: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> np.ndarray:
    """Return substring hashes indexed by (start, shape, name), given code points indexed by (position, name)."""
    padded = np.pad(code_points.astype(np.uint64), ((0, max(map(max, shapes))), (0, 0)))
    hashes = []
    for shape in shapes:
        acc = 0
        for position in shape:
            acc = (acc + padded[position:][: len(code_points)]) * _HASH_MULTIPLIER
        hashes.append(acc ^ acc >> np.uint64(32))
    return np.stack(hashes, axis=1).view(np.int64)


def _position_salt(length: int, start: np.ndarray | int = 0) -> np.ndarray | int:
    """Return the salt added to a substring's hash to encode its start position and the name's length."""
    return length * (length + 1) // 2 + start


def _max_segmented_length(threshold: Fraction) -> int:
    return int((MAX_SEGMENTED_SLACK + 2) / (1 - threshold) + MAX_SEGMENTED_SLACK) // 2


def _build_signatures(
    names: pa.Array,
    signature_func: Callable[[np.ndarray], Iterator[_SignatureBatch]],
    threshold: Fraction,
) -> pa.Array:
    """Return a signature list per name. `signature_func` takes the `hash_substrings` of equal-length names."""
    texts = names.to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(names).to_numpy()
    values = [np.empty(0, np.int64)]
    parent_indices = [np.empty(0, np.int64)]
    for length in np.unique(lengths[lengths <= _max_segmented_length(threshold)]):
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length_rows, len(same_length_rows) * length // _CHAR_BATCH_SIZE + 1
        ):
            code_points = np.frombuffer(
                "".join(texts[rows]).encode("utf-32-le"), "<u4"
            ).reshape(len(rows), length)
            for signatures, name_indices in signature_func(
                hash_substrings(np.ascontiguousarray(code_points.T), _SHAPES)
            ):
                values.append(signatures)
                parent_indices.append(rows[name_indices])
    parent_indices = np.concatenate(parent_indices)
    offsets = np.append(0, np.bincount(parent_indices, minlength=len(names)).cumsum())
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        np.concatenate(values)[parent_indices.argsort(kind="stable")],
    )


def segment_index_signatures(names: pa.Array, threshold: Fraction) -> pa.Array:
    """Return each name's index signatures: one for its length and one per substring that a segment could query."""

    def generate_signatures(hashes: np.ndarray) -> Iterator[_SignatureBatch]:
        length, _, num_names = hashes.shape
        start, shape = np.nonzero(
            np.add.outer(np.arange(length), list(map(max, _SHAPES))) < length
        )
        signatures = (
            hashes[start, shape].T
            + _position_salt(length, start)
            + shape * _SHAPE_HASH_STEP
        )
        yield signatures.ravel(), np.arange(num_names).repeat(len(start))
        yield np.full(num_names, _position_salt(length)), np.arange(num_names)

    return _build_signatures(names, generate_signatures, threshold)


class _SegmentPattern(NamedTuple):
    """How a matching segment appears in one name. A tolerant one may contain or follow an unmatched (`spare`) character."""

    shape: int
    shift: int = 0
    spare: int = 0


def _match_patterns(
    length: int, strength: int
) -> list[tuple[_SegmentPattern, _SegmentPattern]]:
    """Return every way a segment can match, as (query name pattern, indexed name pattern) pairs."""
    contiguous, *gapped = (
        shape_id for shape_id, shape in enumerate(_SHAPES) if len(shape) == length
    )
    exact = _SegmentPattern(contiguous)
    variants = (
        [
            _SegmentPattern(contiguous, shift=1, spare=1),
            *(_SegmentPattern(shape, spare=1) for shape in gapped),
        ]
        if strength > 1
        else []
    )
    return [
        (exact, exact),
        *((variant, exact) for variant in variants),
        *((exact, variant) for variant in variants),
    ]


class SegmentLayouts:
    """Selects the lowest-cost layout of segments of the given `kinds`.

    A segment's level is the number of unmatched characters needed to break the earlier segments. It starts at offset
    level + delay in the common subsequence, and any length beyond the minimum adds to the next segment's delay.
    """

    def __init__(self, kinds: Sequence[tuple[int, int]]):
        lengths, self._strengths = np.array(kinds).T
        self._extras = lengths - self._strengths - 1
        pattern_pairs = [
            (kind_id, *pair)
            for kind_id, kind in enumerate(kinds)
            for pair in _match_patterns(*kind)
        ]
        self._kind_of_form, self._our_looks, self._their_looks = map(
            np.transpose, zip(*pattern_pairs)
        )

    def cheapest(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the delay and kind per (level, name) that minimize the total of `costs[level, delay, kind, name]`.

        The kind is -1 at levels that a tolerant segment skips.
        """
        total_costs, (num_levels, num_delays, num_kinds, num_names) = (
            costs.copy(),
            costs.shape,
        )
        next_delay = np.add.outer(np.arange(num_delays), self._extras)
        remaining_cost = np.full(
            (num_levels + self._strengths.max(), next_delay.max() + 1, num_names),
            np.inf,
            costs.dtype,
        )
        remaining_cost[num_levels, :num_delays] = 0
        for level in reversed(range(num_levels)):
            total_costs[level] += remaining_cost[level + self._strengths, next_delay]
            remaining_cost[level, :num_delays] = np.minimum.accumulate(
                total_costs[level].min(axis=1)[::-1]
            )[::-1]
        delay, kind = np.empty((2, num_levels, num_names), np.int64)
        next_level = min_delay = np.zeros(num_names, np.int64)
        for level, level_costs in enumerate(total_costs):
            feasible_costs = np.where(
                np.arange(num_delays)[:, None, None] >= min_delay, level_costs, np.inf
            )
            delay[level], best_kind = np.divmod(
                feasible_costs.reshape(-1, num_names).argmin(axis=0), num_kinds
            )
            kind[level] = np.where(next_level == level, best_kind, -1)
            next_state = (
                level + self._strengths[best_kind],
                delay[level] + self._extras[best_kind],
            )
            next_level, min_delay = np.where(
                next_level == level, next_state, (next_level, min_delay)
            )
        return delay, kind

    def _cases(self, query_slack: int, index_slack: int) -> np.ndarray:
        """Enumerate how many unmatched characters in the query and indexed names can precede each pattern pair."""
        cases = query_skips, index_skips, pattern = np.indices(
            (query_slack + 1, index_slack + 1, len(self._kind_of_form))
        )
        (_, _, query_used), (_, index_shift, index_used) = (
            self._our_looks[:, pattern],
            self._their_looks[:, pattern],
        )
        # A position reachable by a shift in either name is queried only once.
        is_valid = (
            (query_skips + query_used <= query_slack)
            & (index_skips + index_used <= index_slack)
            & (query_skips * index_shift == 0)
        )
        return cases[:, is_valid, None]

    def choose(
        self,
        hashes: np.ndarray,
        index_length: int,
        common_length: int,
        counters: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return (signatures, name indices, estimated counts) for querying indexed names of length `index_length`."""
        query_slack = len(hashes) - common_length
        index_slack = index_length - common_length
        name_indices = np.arange(hashes.shape[-1])
        num_levels = query_slack + index_slack + 1
        query_skips, index_skips, pattern = self._cases(query_slack, index_slack)
        (query_shape, query_shift, _), (index_shape, index_shift, _) = (
            self._our_looks[:, pattern],
            self._their_looks[:, pattern],
        )
        level = query_skips + index_skips
        kind = self._kind_of_form[pattern]
        delay = np.arange(common_length - num_levels)
        salt = (
            _position_salt(index_length, level + delay + index_skips + index_shift)
            + index_shape * _SHAPE_HASH_STEP
        )
        signatures = (
            hashes[level + delay + query_skips + query_shift, query_shape]
            + salt[..., None]
        )
        counts = estimate_counts(signatures, counters)
        costs = np.zeros(
            (num_levels, len(delay), len(self._extras), len(name_indices)), np.float32
        )
        for case_level, case_kind, case_counts in zip(
            level.ravel().tolist(), kind.ravel().tolist(), counts
        ):
            costs[case_level, :, case_kind] += case_counts
        chosen_delay, chosen_kind = (
            choice[level, name_indices] for choice in self.cheapest(costs)
        )
        case_idx, name_idx = np.nonzero(chosen_kind == kind)
        selected = (case_idx, chosen_delay[case_idx, name_idx], name_idx)
        return signatures[selected], name_idx, counts[selected]


def segment_query_signatures(
    names: pa.Array,
    threshold: Fraction,
    counters: np.ndarray,
    lengths: Sequence[int] | None = None,
) -> pa.Array:
    """Return each name's query signatures.

    Every similar name counted in `counters` has at least one of them among its `segment_index_signatures`.
    Passing the `lengths` of the indexed names avoids querying other lengths.
    """
    numerator, denominator = threshold.as_integer_ratio()
    index_lengths = [
        length
        for length in range(_max_segmented_length(threshold) + 1)
        if lengths is None or length in lengths
    ]
    plain_layouts = SegmentLayouts(PLAIN)
    tolerant_layouts = SegmentLayouts(PLAIN + TOLERANT)

    def generate_signatures(hashes: np.ndarray) -> Iterator[_SignatureBatch]:
        length, _, num_names = hashes.shape
        for index_length in index_lengths:
            common_length = (length + index_length) * numerator // (
                2 * denominator
            ) + min(length + index_length, 1)
            slack = length + index_length - 2 * common_length
            if common_length > min(length, index_length) or slack > MAX_SEGMENTED_SLACK:
                continue
            if common_length < slack + 2:
                # Too short to fit the segments (e.g. single-character names), so match on length alone.
                yield np.full(num_names, _position_salt(index_length)), np.arange(
                    num_names
                )
                continue
            signatures, name_indices, counts = plain_layouts.choose(
                hashes, index_length, common_length, counters
            )
            is_over_budget = np.bincount(name_indices, counts) > CANDIDATE_BUDGET
            keep_mask = (counts > 0) & ~is_over_budget[name_indices]
            yield signatures[keep_mask], name_indices[keep_mask]
            if len(over_budget := np.flatnonzero(is_over_budget)):
                signatures, name_indices, counts = tolerant_layouts.choose(
                    hashes.take(over_budget, -1), index_length, common_length, counters
                )
                yield signatures[counts > 0], over_budget[name_indices[counts > 0]]

    return _build_signatures(names, generate_signatures, threshold)


def build_count_sketch(signatures: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the hashed counters from distinct `signatures` and their occurrence `counts`."""
    counters = np.zeros(
        min(MAX_COUNTERS, 1 << (_COUNTERS_PER_STRING * len(signatures)).bit_length()),
        np.uint8,
    )
    slots, inverse = np.unique(signatures & (len(counters) - 1), return_inverse=True)
    counters[slots] = _DECODED_COUNTS.searchsorted(np.bincount(inverse, counts)).clip(
        max=len(_DECODED_COUNTS) - 1
    )
    return counters
