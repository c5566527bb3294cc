"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallybrook.operators.joins import lookup
from tallybrook.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Once at most this many edges remain, a single task finishes with union-find instead of further contraction passes.
MAX_LOCAL_EDGES = 100_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    yield pa.record_batch(
        {"node": nodes, "leader": [find_root(node) for node in nodes]}
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest hash among itself and its neighbours."""
    leader_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", leader_expr)
    return endpoints.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each node of the undirected bigint `edges` (a, b) with a representative node of its component.

    Returns (node, leader); nodes with only a self-loop are omitted. Each pass merges every node into its
    leader and shrinks the graph by a constant factor, so even a long chain needs only O(log n) passes.
    """
    edges = _deduplicate_edges(edges)
    leaders_by_pass: list[DataFrame] = []
    while True:
        leaders = materialize(_select_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges, leaders.withColumnRenamed("node", endpoint), endpoint, "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _deduplicate_edges(edges)
        num_edges = edges.count()
        if num_edges <= max_local_edges:
            break
    if num_edges:
        leaders_by_pass.append(
            edges.repartition(1).mapInArrow(_union_find, "node bigint, leader bigint")
        )

    labels = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        joined = lookup(
            leaders, labels.selectExpr("node AS leader", "leader AS final"), "leader"
        )
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels
