"""Group near-duplicate documents: generate candidate pairs with MinHash LSH, then verify exact Jaccard similarity.

Documents with identical shingle sets are first collapsed into one node. The smallest node in each bucket is its hub
and is paired with every other member. This star needs only one edge per member and resolves simple near-duplicate
clusters of any size.

A single star would miss links between members that are dissimilar to the hub. Nodes in buckets that still span several
components are therefore rebucketed by their rarest shingles, which loses no links (prefix filtering: Xiao, Wang, Lin
and Yu, 2008). This prunes texts that only share a template or have diverged far from a common original. Further rounds
of stars resolve the rest, pairing only members of different components. Rejected pairs are tracked, so no two sets are
compared twice.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, every, expr, first

from tallybrook.llm.arrays import to_list_array
from tallybrook.llm.corpus import wrap_documents, select_id_and_text
from tallybrook.llm.minhash import (
    compute_band_buckets,
    choose_band_width,
    compute_shingle_sets,
    compute_signatures,
)
from tallybrook.llm.tasks import map_column
from tallybrook.operators.components import connected_components
from tallybrook.operators.joins import lookup, salted_join
from tallybrook.operators.keyed import top_n_per_key
from tallybrook.session import materialize

# Factor by which the number of hubs per unresolved bucket grows on each iteration.
HUB_GROWTH = 32
# Maximum number of ids to broadcast. Broadcasting avoids shuffling the texts or shingle sets they are joined to.
BROADCAST_IDS = 2_000_000


class SimilarityConfig(NamedTuple):
    """Documents are linked if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 80
    # LSH false negative rate for a pair exactly at the threshold; it falls steeply above the threshold.
    miss_rate: float = 1e-4


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    ids = materialize(ids)
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_width = choose_band_width(config.percent / 100, config.miss_rate)

    def sketch_batch(column: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(column, config.words)
        digests = [
            hashlib.sha256(hashes[start:end]).digest()[:16]
            for start, end in pairwise(offsets)
        ]
        buckets = compute_band_buckets(compute_signatures(hashes, offsets), band_width)
        return [
            np.diff(offsets),
            digests,
            to_list_array(buckets.ravel(), np.arange(len(offsets)) * buckets.shape[1]),
        ]

    return map_column(
        texts,
        "text",
        sketch_batch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _compute_candidate_shingles(
    texts: DataFrame, members: DataFrame, words: int
) -> DataFrame:
    def shingle_batch(column: pa.Array) -> list:
        hashes, offsets = compute_shingle_sets(column, words)
        return [to_list_array(hashes.view(np.int64), offsets)]

    candidates = texts.toDF("node", "text").join(
        _broadcast_if_small(members.select("node").distinct()), "node", "left_semi"
    )
    return map_column(candidates, "text", shingle_batch, "shingles array<bigint>")


def _build_band_members(nodes: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket that contains more than one node.

    `leader` is the node's current component id. `shareable` is an upper bound on its shingle overlap with any
    node it must be compared with in this bucket.
    """
    members = nodes.selectExpr("explode(buckets) AS bucket", "node", "n_shingles")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("n_shingles").alias("size")
    )
    colliding_members = lookup(members, buckets.filter("size > 1"), "bucket", "inner")
    return colliding_members.selectExpr(
        *members.columns,
        "n_shingles AS shareable",
        "node AS leader",
        "node = hub AS is_hub",
    )


def _with_component_ids(members: DataFrame, leaders: DataFrame) -> DataFrame:
    return lookup(members.drop("leader"), leaders, "node").withColumn(
        "leader", coalesce("leader", "node")
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return (bucket, size) for buckets whose members span more than one component."""
    aggregations = (
        count("*").alias("size"),
        expr("min(leader) < max(leader) AS spans"),
    )
    return members.groupBy("bucket").agg(*aggregations).filter("spans").drop("spans")


def _build_rare_shingle_members(nodes: DataFrame, percent: int) -> DataFrame:
    """Apply prefix filtering: bucket each node by every shingle that could be the rarest one shared with a match.

    `nodes` must include the shingle sets. A pair only needs comparing in the bucket of its rarest shared shingle,
    so rarer shingles cannot count toward its overlap.
    """
    postings = nodes.selectExpr(
        "explode(shingles) AS bucket",
        "node",
        "leader",
        "text_id",
        "size(shingles) AS n_shingles",
    )
    # Shingles that occur in only one component are treated as the rarest and get no bucket.
    max_overlap_sql = (
        "row_number() OVER (PARTITION BY node, text_id ORDER BY size DESC, bucket)"
    )
    return (
        lookup(postings, _find_multi_component_buckets(postings), "bucket", "inner")
        .selectExpr(
            "bucket",
            "node",
            "bigint(n_shingles) AS n_shingles",
            f"bigint({max_overlap_sql}) AS shareable",
            "leader",
        )
        .filter(f"100 * shareable >= {percent} * n_shingles")
    )


def _with_hub_schedule(members: DataFrame, percent: int) -> DataFrame:
    """Keep buckets that may contain undiscovered links, adding `due` (is a pending hub) and `waiting` (their count).

    Every such link has an endpoint outside the bucket's largest component. Its smaller endpoint also has enough
    possible overlap to match a set of its own size. Using either kind of member as hubs finds all links, so the
    less common kind is chosen.
    """
    hub_eligible_sql = f"{100 + percent} * shareable >= {2 * percent} * n_shingles"
    buckets = (
        members.groupBy("bucket", "leader")
        .agg(count("*").alias("size"), expr(f"count_if({hub_eligible_sql}) AS leading"))
        .groupBy("bucket")
        .agg(
            expr("max_by(leader, (size, leader)) AS main"),
            F.sum("leading").alias("able"),
            expr("least(sum(size) - max(size), sum(leading)) AS waiting"),
        )
    )
    return lookup(members, buckets.filter("waiting > 0"), "bucket", "inner").selectExpr(
        *members.columns,
        "waiting",
        f"if(waiting < able, leader != main, {hub_eligible_sql}) AS due",
    )


def _as_hubs(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "bucket", "struct(node, n_shingles, shareable, leader) AS hub"
    )


def _build_star_edges(member_hub_pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct candidate edges (a, b) between a member and its `hub` that could merge two components."""
    return (
        member_hub_pairs.filter("leader != hub.leader")
        .filter(
            f"{100 + percent} * least(shareable, hub.shareable) >= {percent} * (n_shingles + hub.n_shingles)"
        )
        .selectExpr("least(hub.node, node) AS a", "greatest(hub.node, node) AS b")
        .distinct()
    )


def _confirm(
    edges: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Split candidate edges into (confirmed, rejected) by the exact Jaccard similarity of their shingle sets."""
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            sets.selectExpr(f"node AS {endpoint}", f"shingles AS {endpoint}_set"),
            endpoint,
            "inner",
        )
    overlap_sql = "bigint(size(array_intersect(a_set, b_set)))"
    is_link_sql = f"{100 + percent} * {overlap_sql} >= {percent}L * (size(a_set) + size(b_set)) AS is_link"
    checked_edges = materialize(edges.selectExpr("a", "b", is_link_sql))
    return checked_edges.filter("is_link").select("a", "b"), checked_edges.filter(
        "NOT is_link"
    ).select("a", "b")


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, leader) for each linked node, where `leader` identifies its connected component."""
    percent = config.percent
    members = materialize(_build_band_members(nodes))
    sets = materialize(_compute_candidate_shingles(texts, members, config.words))
    member_hub_pairs = lookup(
        members, _as_hubs(members.filter("is_hub")), "bucket", "inner"
    )
    links, rejected = _confirm(
        _build_star_edges(member_hub_pairs, percent), sets, percent
    )
    leaders = materialize(connected_components(links))

    non_hubs = _with_component_ids(
        members.filter("NOT is_hub").select("bucket", "node"), leaders
    )
    unresolved = (
        lookup(non_hubs, _find_multi_component_buckets(non_hubs), "bucket", "left_semi")
        .select("node", "leader")
        .distinct()
    )
    sets = materialize(
        sets.join(_broadcast_if_small(unresolved), "node").withColumn(
            "text_id", F.hash("shingles")
        )
    )
    members = _build_rare_shingle_members(sets, percent)
    max_hubs = HUB_GROWTH
    remaining = sets
    while not remaining.isEmpty():
        members = materialize(_with_hub_schedule(materialize(members), percent))
        # If a bucket has too many pending hubs, try the highest-overlap members first: they link most of the others.
        remaining = members.filter(members.waiting > max_hubs)
        top_members = top_n_per_key(
            remaining, "bucket", [expr("-shareable / n_shingles"), "node"], max_hubs
        ).drop("rank")
        hubs = members.filter(members.due & (members.waiting <= max_hubs)).union(
            top_members
        )
        edges = _build_star_edges(
            salted_join(members, _as_hubs(hubs), "bucket"), percent
        )
        links, newly_rejected = _confirm(
            edges.join(rejected, ["a", "b"], "left_anti"), sets, percent
        )
        leaders = materialize(connected_components(links.union(leaders)))
        rejected = rejected.union(newly_rejected)
        members = _with_component_ids(remaining.drop("waiting", "due"), leaders)
        max_hubs = max_hubs * HUB_GROWTH
    return leaders


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each input row.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text shorter than the shingle width has a single
    shingle of all its words; a null or blank text has no shingles and no links. Long texts are not truncated. A row
    with a null id has no links, gets a null component and is kept. Duplicate rows get the same result; different texts
    with the same id are each compared and may merge their groups. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(_compute_sketches(texts, config))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        first("n_shingles").alias("n_shingles"),
        first("buckets").alias("buckets"),
    )
    leaders = _find_connected_components(nodes, texts, config)
    components = lookup(
        leaders,
        leaders.groupBy("leader").agg(F.min("node").alias("smallest")),
        "leader",
    )
    digest_components = lookup(nodes, components, "node").selectExpr(
        "digest", "coalesce(smallest, node) AS smallest"
    )
    return lookup(sketches, digest_components, "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "if(smallest < doc_id, smallest, doc_id) AS component_id",
        "(smallest < doc_id) IS NOT TRUE AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `documents` kept by `find_near_duplicate_groups`, deduplicated on id and text."""
    ids = find_near_duplicate_groups(documents, config).groupBy(
        col("doc_id").alias("id")
    )
    flagged_ids = _broadcast_if_small(
        ids.agg(every("kept").alias("kept"), count("*").alias("n")).filter(
            "NOT kept OR n > 1"
        )
    )
    rows = wrap_documents(documents).select("*", "document.doc_id", "document.text")
    join_condition = expr("doc_id <=> id")
    deduplicated = rows.join(
        flagged_ids.filter("kept"), join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        rows.join(flagged_ids, join_condition, "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )
