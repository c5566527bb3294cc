"""Measure how filters overlap and what each would remove under every possible filter order.

Each filter is evaluated once per document. The documents in each group are counted by the set of filters they fail,
giving a tensor with one (pass, fail) axis per filter. Every metric for every order is a contraction of that tensor
that selects pass, fail or both along each axis, so no order is ever actually executed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallybrook.llm.tasks import Batches, map_batches

PASS, FAIL, BOTH = np.array([(1, 0), (0, 1), (1, 1)])
# Each metric's selectors for the filters before a step, the step's own filter, and the filters after it.
AUDIT_METRICS = {
    "kept": (PASS, PASS, BOTH),
    "removed": (PASS, FAIL, BOTH),
    "failing": (BOTH, FAIL, BOTH),
    "unique_fails": (PASS, FAIL, PASS),
}
_ROWS_PER_BATCH = 100_000


def _build_selectors(
    orders: np.ndarray, before: np.ndarray, current: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Return the vector to contract each filter's axis with, for each step of each order."""
    positions = orders.argsort(axis=1).T[:, :, None]
    selectors = np.array([before, current, after])[
        np.sign(positions - np.arange(orders.shape[1])) + 1
    ]
    return selectors.reshape(orders.shape[1], orders.size, 2)


def compute_step_metrics(
    tensor: np.ndarray, orders: np.ndarray
) -> dict[str, np.ndarray]:
    """Contract a (counter, group, *filters) tensor into a (counter, group, order * step) array per `AUDIT_METRICS` key."""
    counter_axis, group_axis, step_axis, *filter_axes = range(orders.shape[1] + 3)
    metrics = {}
    for name, selection in AUDIT_METRICS.items():
        operands = [tensor, [counter_axis, group_axis, *filter_axes]]
        for axis, vectors in zip(filter_axes, _build_selectors(orders, *selection)):
            operands += [vectors, [step_axis, axis]]
        metrics[name] = np.einsum(*operands, [counter_axis, group_axis, step_axis])
    return metrics


def _build_count_tensor(
    groups: pa.RecordBatch, n_filters: int, n_counters: int
) -> np.ndarray:
    cells, counts = groups["cells"].flatten().flatten()
    group_indices = np.repeat(np.arange(len(groups)), groups["cells"].value_lengths())
    flat_counts = np.zeros((n_counters, len(groups), 1 << n_filters), np.int64)
    flat_counts[:, group_indices, cells.to_numpy()] = (
        counts.flatten().to_numpy().reshape(-1, n_counters).T
    )
    return flat_counts.reshape(n_counters, len(groups), *[2] * n_filters)


def _build_report_batch(
    groups: pa.RecordBatch,
    orders: np.ndarray,
    order_labels: list[str],
    counter_names: list[str],
) -> pa.RecordBatch:
    n_filters = orders.shape[1]
    metrics = compute_step_metrics(
        _build_count_tensor(groups, n_filters, len(counter_names) + 1), orders
    )
    removed, *removed_by_counter = metrics["removed"]
    filter_one_hot = np.eye(n_filters, dtype=np.int64)[orders.ravel()]
    counts = {
        "kept": metrics["kept"][0],
        "removed": removed,
        "redundant": metrics["failing"][0] - removed,
        "unique_fails": metrics["unique_fails"][0],
        **dict(zip(counter_names, removed_by_counter)),
        "shapley": np.einsum("ps,sf->pf", removed, filter_one_hot)[:, orders.ravel()],
    }
    group, order, step = np.indices((len(groups), *orders.shape), np.int32).reshape(
        3, -1
    )
    keys = {
        "part": groups["part"].take(group),
        "filter_order": pa.array(order_labels).take(order),
        "step": step + 1,
    }
    return pa.record_batch(
        keys | {name: values.ravel() for name, values in counts.items()}
    )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    counters: Mapping[str, Column] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Audit the filters in `fail_conditions` (filter name to condition), grouped by `group_key`.

    Returns one row, even if all counts are zero, per `part` (the group key), `filter_order` (names joined by
    `separator`; all permutations unless `orders` is given) and 1-based `step`. It counts the rows that are `kept`
    after the step, `removed` by it, `redundant` (fail its filter but were removed earlier) and `unique_fails` (fail
    only its filter). Each of `counters` counts the removed rows that match its condition. `shapley` sums the rows
    the step's filter removes across all orders; divided by the number of permutations, it is the Shapley value.

    Counts are pre-aggregated before the shuffle, leaving one cell per group and filter set, so skewed groups are
    safe. A null condition is treated as false and a null group key as ''. Duplicate rows are counted separately,
    unreferenced columns are ignored, and empty input produces empty output.
    """
    filter_names, counters = list(fail_conditions), counters or {}
    orders = [list(order) for order in orders or permutations(filter_names)]
    if not filter_names or any(
        sorted(order) != sorted(filter_names) for order in orders
    ):
        raise ValueError(
            "There must be a filter, and each order must name every filter once."
        )
    order_indices = np.array(
        [[filter_names.index(name) for name in order] for order in orders]
    )
    order_labels = [separator.join(order) for order in orders]
    counter_names = list(counters)
    groups_per_batch = max(
        1, _ROWS_PER_BATCH // max(order_indices.size, 1 << len(filter_names))
    )

    def build_report(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), groups_per_batch):
                yield _build_report_batch(
                    batch.slice(start, groups_per_batch),
                    order_indices,
                    order_labels,
                    counter_names,
                )

    fail_bitmask = sum(
        when(fail_conditions[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(reversed(filter_names))
    )
    groups = (
        df.groupBy(
            coalesce(group_key.cast("string"), lit("")).alias("part"),
            fail_bitmask.alias("cell"),
        )
        .agg(array(count("*"), *map(count_if, counters.values())).alias("counts"))
        .groupBy("part")
        .agg(collect_list(struct("cell", "counts")).alias("cells"))
    )
    count_fields = (
        f"`{name}` bigint"
        for name in (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *counters,
            "shapley",
        )
    )
    return map_batches(
        groups,
        build_report,
        f"part string, filter_order string, step int, {', '.join(count_fields)}",
    )
