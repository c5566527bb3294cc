"""Chunk signatures for long names, selected by their frequency on the other side of the join.

These cover the "long pairs", which have too much slack (unmatched characters) for `segments`. Take disjoint chunks
of one name, more than half as many as the pair's slack. By the pigeonhole principle, some chunk has at most one
edit: the other name contains it with at most one deletion or insertion, shifted by no more than the slack.

The index side emits its substrings, keyed by length class and by the zone they start in. For each length class, a
name on the query side selects the chunks with the fewest estimated matches, which avoids the boilerplate in transfer
or invoice text. If even those would match more names than the class contains, it queries the whole class instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.operators.segments import (
    MAX_SEGMENTED_SLACK,
    estimate_counts,
    hash_substrings,
)
from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_WIDTHS = (4, 5, 6)
NUM_ZONES = 6
# Almost any two texts longer than this share a chunk, so longer length classes are only queried as a whole.
MAX_CHUNKED_LENGTH = 1024

# Inclusive upper bound of each length class.
_LENGTH_CLASSES = np.unique(np.ceil(1.2 ** np.arange(120))).astype(np.int64)
# A chunk with one deletion is a contiguous substring. So is the remainder of one with an insertion next to either end.
_CONTIGUOUS_SHAPES = [tuple(range(width - 1)) for width in CHUNK_WIDTHS]
_GAPPED_SHAPES = [
    (*range(gap), *range(gap + 1, width + 1))
    for width in CHUNK_WIDTHS
    for gap in range(2, width - 1)
]
# A chunk queries each of its single-deletion variants, and finally the full chunk against the gapped substrings.
_DELETIONS = [
    (width, deleted) for width in CHUNK_WIDTHS for deleted in range(width + 1)
]
_QUERY_SHAPES = [
    tuple(i for i in range(width) if i != deleted) for width, deleted in _DELETIONS
]


def _long_pair_bounds(
    length: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths that form a long pair with `length`, and the minimum number of common characters for each."""
    numerator, denominator = threshold.as_integer_ratio()
    other_lengths = np.arange(1, 2 * length * denominator // numerator + 1)
    min_common = (length + other_lengths) * numerator // (2 * denominator) + 1
    is_long = (min_common <= np.minimum(length, other_lengths)) & (
        length + other_lengths - 2 * min_common > MAX_SEGMENTED_SLACK
    )
    return other_lengths[is_long], min_common[is_long]


def _position_salt(
    length_class: np.ndarray | int,
    zone: np.ndarray | int = NUM_ZONES,
    gapped: np.ndarray | bool = False,
) -> np.ndarray:
    """Return the salt added to a substring hash, always negative. Without a zone, it is the whole-class signature."""
    return np.atleast_1d(~((length_class * (NUM_ZONES + 1) + zone) * 2 + gapped))


def _zone_index(length_class: int, start: np.ndarray) -> np.ndarray:
    return (start * NUM_ZONES // _LENGTH_CLASSES[length_class]).clip(0, NUM_ZONES - 1)


def _shape_hashes(name: str, shapes: list[tuple[int, ...]]) -> np.ndarray:
    """Return the hashes of a name's substrings, indexed by (start, shape)."""
    return hash_substrings(
        np.frombuffer(name.encode("utf-32-le"), "<u4")[:, None], shapes
    )[..., 0]


def _build_signatures(
    names: pa.Array,
    signature_fn: Callable[[str], Iterator[np.ndarray]],
    threshold: Fraction,
) -> pa.Array:
    """Return a list of distinct signatures per name. Names too short for a long pair get an empty list."""
    min_length = (
        int(MAX_SEGMENTED_SLACK * threshold / (2 - 2 * threshold))
        if threshold < 1
        else np.inf
    )
    rows = np.flatnonzero(pc.utf8_length(names).to_numpy() >= min_length)
    empty = np.empty(0, np.int64)
    signatures = [
        np.unique(np.concatenate([empty, *signature_fn(name)]))
        for name in names.take(rows).to_pylist()
    ]
    sizes = np.zeros(len(names) + 1, np.int32)
    sizes[rows + 1] = list(map(len, signatures))
    return pa.ListArray.from_arrays(
        sizes.cumsum(dtype=np.int32), np.concatenate([empty, *signatures])
    )


def chunk_index_signatures(
    names: pa.Array, threshold: Fraction, max_length: int
) -> pa.Array:
    """Return each name's index signatures: one for its length class and one per substring that a chunk could query.

    A name gets none if each of its long pairs would require both names to be longer than `max_length`.
    """
    shapes = _CONTIGUOUS_SHAPES + _GAPPED_SHAPES
    max_offsets = np.array(list(map(max, shapes)))
    is_gapped = np.arange(len(shapes)) >= len(_CONTIGUOUS_SHAPES)

    def generate_signatures(name: str) -> Iterator[np.ndarray]:
        if not (
            np.minimum(_long_pair_bounds(len(name), threshold)[0], len(name))
            <= max_length
        ).any():
            return
        yield _position_salt(length_class := _LENGTH_CLASSES.searchsorted(len(name)))
        if _LENGTH_CLASSES[length_class] <= MAX_CHUNKED_LENGTH:
            starts = np.arange(len(name))[:, None]
            yield (
                _shape_hashes(name, shapes)
                + _position_salt(
                    length_class, _zone_index(length_class, starts), is_gapped
                )
            )[starts + max_offsets < len(name)]

    return _build_signatures(names, generate_signatures, threshold)


def select_min_cost_chunks(costs: np.ndarray, count: int) -> tuple[float, np.ndarray]:
    """Select `count` disjoint chunks that minimize the sum of `costs`, which is indexed by (start, width).

    Returns the total cost and a mask of the selected chunks. The cost is infinite if the name is too short for them.
    """
    length = len(costs)
    selected = np.zeros(costs.shape, bool)
    ends = np.arange(length + 1)[:, None]
    starts = (ends - CHUNK_WIDTHS).clip(0)
    costs_by_end = np.where(
        ends >= CHUNK_WIDTHS, np.take_along_axis(costs, starts, 0), np.inf
    )
    min_costs, totals = np.zeros(length + 1), []
    for _ in range(count):
        totals.append(min_costs[starts] + costs_by_end)
        min_costs = np.minimum.accumulate(totals[-1].min(axis=1))
    for total in reversed(totals) if min_costs[-1] < np.inf else ():
        end, width_index = divmod(total[: length + 1].argmin(), len(CHUNK_WIDTHS))
        length = starts[end, width_index]
        selected[length, width_index] = True
    return min_costs[-1], selected


def chunk_query_signatures(
    names: pa.Array, threshold: Fraction, counters: np.ndarray
) -> pa.Array:
    """Return each name's query signatures.

    Every name counted in `counters` that forms a long pair with it has one of them in its `chunk_index_signatures`.
    """
    widths, deleted = np.array(_DELETIONS).T
    width_mask = widths[:, None] == CHUNK_WIDTHS

    def select_signatures(
        hashes: np.ndarray,
        length_class: int,
        query_slack: np.ndarray,
        index_slack: np.ndarray,
    ) -> np.ndarray:
        starts = np.arange(len(hashes))[:, None]
        first_zone = _zone_index(length_class, starts - query_slack.max())
        last_zone = _zone_index(length_class, starts + 1 + index_slack.max())
        zones = (
            first_zone + np.arange((last_zone - first_zone).max() + 1)[:, None, None]
        )
        signatures = hashes + _position_salt(length_class, zones, deleted == widths)
        counts = estimate_counts(signatures, counters) * (zones <= last_zone)
        cost, selected = select_min_cost_chunks(
            counts.sum(axis=0) @ width_mask, (query_slack + index_slack).max() // 2 + 1
        )
        if cost >= estimate_counts(_position_salt(length_class), counters)[0]:
            return _position_salt(length_class)
        return signatures[(counts > 0) & (selected @ width_mask.T)]

    def generate_signatures(name: str) -> Iterator[np.ndarray]:
        other_lengths, min_common = _long_pair_bounds(len(name), threshold)
        classes = _LENGTH_CLASSES.searchsorted(other_lengths)
        hashes = _shape_hashes(name, _QUERY_SHAPES)
        for length_class in np.unique(
            classes[estimate_counts(_position_salt(classes), counters) > 0]
        ):
            slacks = (len(name) - min_common)[classes == length_class], (
                other_lengths - min_common
            )[classes == length_class]
            yield (
                select_signatures(hashes, length_class, *slacks)
                if _LENGTH_CLASSES[length_class] <= MAX_CHUNKED_LENGTH
                else _position_salt(length_class)
            )

    return _build_signatures(names, generate_signatures, threshold)
