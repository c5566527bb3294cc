"""Parallel first-come, first-served conflict resolution.

Claims to create a key are processed in order. A claim wins unless one of its blockers was created by an earlier
winner, which gives the lexicographically first maximal independent set. A parallel pass resolves most claims
(Blelloch, Fineman and Shun, 2012), but only the head of each dependency chain. The remaining claims are therefore
split into groups that share no key. Groups are resolved in parallel, and the claims within each group sequentially.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, xxhash64

from tallybrook.operators.components import connected_components
from tallybrook.operators.joins import anti_join, lookup, union_all
from tallybrook.operators.keyed import top_n_per_key
from tallybrook.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Up to this many blocker rows are resolved as a single group, without computing connected components.
MAX_LOCAL_ROWS = 100_000
# Approximate number of rows per group that a task resolves at once. The rest are deferred to the next pass.
ROWS_PER_TASK = 1_000_000
_SAMPLES_PER_TASK = 64


def _resolve_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_group, created_keys = None, set()
    for batch in batches:
        is_winner = []
        for group, key, blockers in zip(
            *(batch[name].to_pylist() for name in ("group", "key", "blockers"))
        ):
            if group != current_group:
                current_group, created_keys = group, set()
            is_winner.append(created_keys.isdisjoint(blockers))
            if is_winner[-1]:
                created_keys.add(key)
        yield batch.filter(pa.array(is_winner))


def _served(grouped: DataFrame) -> DataFrame:
    queues = grouped.repartition("group").groupBy("group", "turn", "key")
    queues = queues.agg(collect_set("blocker").alias("blockers")).sortWithinPartitions(
        "group", "turn"
    )
    return materialize(
        queues.mapInArrow(_resolve_sequentially, queues.schema).select("key", "turn")
    )


def _with_conflict_group(claims: DataFrame) -> DataFrame:
    """Add `group`, the connected component of claims linked by their keys. Hash collisions only merge groups."""
    labels = connected_components(
        claims.selectExpr("xxhash64(key) AS a", "xxhash64(blocker) AS b")
    )
    labelled = lookup(claims.withColumn("node", xxhash64("key")), labels, "node")
    return materialize(
        labelled.selectExpr(*claims.columns, "coalesce(leader, node) AS group")
    )


def _earliest_claims_per_group(grouped: DataFrame, rows_per_task: int) -> DataFrame:
    """Return each group's earliest claims, about `rows_per_task` rows. Later claims cannot affect their outcome."""
    sample = grouped.filter(
        f"pmod(xxhash64(turn, blocker), {max(1, rows_per_task // _SAMPLES_PER_TASK)}) = 0"
    )
    cutoffs = top_n_per_key(sample, "group", ["turn"], _SAMPLES_PER_TASK).filter(
        col("rank") == _SAMPLES_PER_TASK
    )
    with_cutoff = lookup(
        grouped, cutoffs.selectExpr("group", "turn AS last_turn"), "group"
    )
    return with_cutoff.filter("last_turn IS NULL OR turn <= last_turn")


def _unresolved_claims(claims: DataFrame, winners: DataFrame) -> DataFrame:
    resolved = lookup(
        claims, winners.selectExpr("key AS blocker"), "blocker", "left_semi"
    )
    return materialize(
        anti_join(claims.select("turn", "key", "blocker"), resolved, "turn")
    )


def resolve_claims(
    claims: DataFrame,
    max_local_rows: int = MAX_LOCAL_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the (key, turn) of the claims that win when all claims are processed in `turn` order.

    `claims` has one row (turn, key, blocker) per blocker of each claim, including the claim's own key. `turn`
    identifies the claim. In each pass, a claim wins if none of its blockers is claimed earlier; each remaining group
    is then resolved sequentially. Only groups with more than `rows_per_task` rows can require another pass.
    """
    winners: list[DataFrame] = []
    while True:
        first_claims = claims.groupBy(col("key").alias("blocker")).agg(
            F.min("turn").alias("first_turn")
        )
        # A blocker that is only claimed later, or not at all, can never block.
        conflicts = materialize(
            lookup(claims, first_claims, "blocker", "inner").filter(
                "first_turn <= turn"
            )
        )
        unopposed = expr("every(first_turn = turn) AS unopposed")
        winners.append(
            materialize(
                conflicts.groupBy("key", "turn")
                .agg(unopposed)
                .filter("unopposed")
                .drop("unopposed")
            )
        )
        claims = _unresolved_claims(conflicts, winners[-1])
        num_remaining = claims.count()
        if num_remaining <= max_local_rows:
            local_winners = (
                [_served(claims.withColumn("group", lit(0)))] if num_remaining else []
            )
            return union_all(winners + local_winners)
        winners.append(
            _served(
                _earliest_claims_per_group(_with_conflict_group(claims), rows_per_task)
            )
        )
        claims = _unresolved_claims(claims, winners[-1])
        if claims.isEmpty():
            return union_all(winners)
