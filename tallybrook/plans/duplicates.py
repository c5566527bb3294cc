"""Detect duplicate merchants: directory entries for the same business under different spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr

from tallybrook.functions.similarity import similarity_above
from tallybrook.operators.components import connected_components
from tallybrook.operators.crowds import filter_dense_blocks, is_crowded, neighbours
from tallybrook.operators.joins import lookup, union_all
from tallybrook.operators.keyed import last_per_key
from tallybrook.operators.similarity_join import (
    SIMILARITY_THRESHOLD,
    find_spanning_pairs,
)
from tallybrook.plans.directory import entity_link_counts
from tallybrook.session import materialize


def _star_edges(members: DataFrame, key: str) -> DataFrame:
    """Build edges from each `id` to the lowest id with the same key, connecting a group without an all-pairs join."""
    min_ids = members.groupBy(key).agg(F.min("id").alias("b"))
    return lookup(members, min_ids, key, "inner").selectExpr("id AS a", "b")


def _same_entity_edges(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build edges between merchants that have the same entity id on more than half of their transactions."""
    counts = entity_link_counts(links, ledger)
    most_frequent = last_per_key(
        counts, "merchant_id", "link_count", F.sum("link_count").alias("all_links")
    )
    majority = most_frequent.filter(
        "merchant_entity_id IS NOT NULL AND 2 * link_count > all_links"
    )
    existing = majority.selectExpr("merchant_id AS id", "merchant_entity_id").join(
        merchants.select("id"), "id"
    )
    return _star_edges(materialize(existing), "merchant_entity_id")


def _cross_family_edges(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Build edges between families that contain similar names. The older merchant's name is the probe."""
    probes = older.selectExpr(
        "name AS probe", "first_id AS a", "family AS probe_family"
    )
    targets = newer.selectExpr(
        "name AS target", "last_id AS b", "family AS target_family"
    )
    return find_spanning_pairs(probes, targets).select("a", "b")


def _with_families(names: DataFrame) -> DataFrame:
    """Add `family`: each name's connected component, linking similar alphabetical neighbours in dense blocks."""
    pairs = (
        neighbours(filter_dense_blocks(names, names, "name"), "name")
        .selectExpr("least(one, other) AS older", "greatest(one, other) AS newer")
        .selectExpr(
            "older.name AS probe",
            "newer.name AS target",
            "older.first_id AS a",
            "newer.first_id AS b",
        )
    )
    edges = pairs.filter(
        similarity_above("probe", "target", SIMILARITY_THRESHOLD).isNotNull()
    )
    labels = connected_components(edges).withColumnRenamed("node", "first_id")
    return materialize(
        names.join(labels, "first_id", "left").withColumn(
            "family", coalesce("leader", "first_id")
        )
    )


def _similar_name_edges(merchants: DataFrame) -> DataFrame:
    """Build edges that yield the same connected components as all pairs of similar names would."""
    id_bounds = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    names = (
        merchants.groupBy("normalized_name")
        .agg(*id_bounds)
        .selectExpr("first_id", "last_id", "normalized_name AS name")
    )
    if not is_crowded(merchants, "normalized_name"):
        singletons = names.withColumn("family", col("first_id"))
        return _cross_family_edges(singletons, singletons)
    # Pairs within a family are redundant, so skip the self-join of the largest family entirely.
    names = _with_families(names)
    in_largest_family = (
        col("family")
        == names.groupBy("family").count().orderBy(desc("count")).first().family
    )
    largest_family = names.filter(in_largest_family)
    other_families = names.filter(~in_largest_family)
    intra_family_edges = names.selectExpr("first_id AS a", "family AS b")
    return union_all(
        [
            intra_family_edges,
            _cross_family_edges(names, other_families),
            _cross_family_edges(other_families, largest_family),
        ]
    )


def find_duplicate_clusters(
    merchants: DataFrame, links: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each merchant's cluster id, cluster size and survivor (the member with the most links)."""
    same_name_edges = _star_edges(merchants, "normalized_name")
    edges = union_all(
        [
            _same_entity_edges(merchants, links, ledger),
            same_name_edges,
            _similar_name_edges(merchants),
        ]
    )
    members = materialize(
        merchants.selectExpr("id AS merchant_id")
        .join(
            connected_components(edges).withColumnRenamed("node", "merchant_id"),
            "merchant_id",
            "left",
        )
        .join(links.groupBy("merchant_id").count(), "merchant_id", "left")
        .selectExpr(
            "merchant_id",
            "coalesce(leader, merchant_id) AS leader",
            "coalesce(count, 0) AS links",
        )
    )
    clusters = members.groupBy("leader").agg(
        F.min("merchant_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        expr("min_by(merchant_id, struct(-links, merchant_id)) AS survivor_id"),
    )
    return lookup(members, clusters, "leader", "inner").drop("leader", "links")
