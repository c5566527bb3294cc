"""Reports on the individual merchant matching steps and on gaps in match coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallybrook.functions.text import name_key, empty_to_null, raw_name
from tallybrook.operators.joins import lookup
from tallybrook.plans import cascade, duplicates
from tallybrook.plans.directory import merchant_id_lookup
from tallybrook.plans.ledger import unlinked, unlinked_with_bloom_filter
from tallybrook.session import materialize
from tallybrook.sources.answers import select_best_hits
from tallybrook.sources.store import read_tables


def merchant_identity(spark: SparkSession, source: str) -> DataFrame:
    """Match each transaction to a merchant by the bank's entity id, falling back to the normalized name."""
    ledger, merchants = read_tables(spark, source, "ledger", "merchants")
    entity_lookup = merchants.groupBy("merchant_entity_id").agg(
        F.min("id").alias("holder_id")
    )
    keyed_ledger = ledger.withColumn(
        "key", name_key(coalesce(empty_to_null("merchant_name"), "name"))
    )
    name_lookup = merchant_id_lookup(merchants, "key").filter("key != ''")
    return lookup(
        lookup(keyed_ledger, entity_lookup, "merchant_entity_id"), name_lookup, "key"
    ).selectExpr(
        "transaction_id",
        "coalesce(holder_id, merchant_id) AS merchant_id",
        "if(holder_id IS NOT NULL, 'entity', if(merchant_id IS NOT NULL, 'name', 'none')) AS matched_by",
    )


def fuzzy_matches(spark: SparkSession, source: str, *, limit: int = 3) -> DataFrame:
    """Return the most similar merchants for each unlinked name, with no false negatives above the threshold."""
    ledger, links, merchants, rules = read_tables(
        spark, source, "ledger", "transaction_merchants", "merchants", "rule_entries"
    )
    matches = cascade.find_closest_merchants(
        cascade.get_probe_keys(unlinked_with_bloom_filter(ledger, links), rules),
        merchants,
        limit,
    )
    return matches.selectExpr(
        "probe AS probe_key",
        "rank",
        "merchant_id",
        "target AS normalized_name",
        "score",
    )


def fuzzy_matches_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return the closest merchant for every name in the ledger. Scores are exact, but a few matches may be missed."""
    ledger, merchants, rules = read_tables(
        spark, source, "ledger", "merchants", "rule_entries"
    )
    matches = cascade.find_closest_merchants(
        cascade.get_probe_keys(ledger, rules), merchants, 1, lossy=True
    )
    return matches.selectExpr("probe AS probe_key", "merchant_id", "score")


def score_search_answers(spark: SparkSession, source: str) -> DataFrame:
    """Return the search hit that confirms each name, falling back to the top hit as a best guess."""
    return select_best_hits(*read_tables(spark, source, "search_answers"))


def merchant_duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster merchants by similar names or a shared entity id, and pick the canonical merchant of each cluster."""
    return duplicates.find_duplicate_clusters(
        *read_tables(spark, source, "merchants", "transaction_merchants", "ledger")
    )


def frequent_unresolved_names(
    spark: SparkSession, source: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Return names that make up at least `min_share` of the unlinked backlog, where a new mapping would help most.

    Map-side aggregation makes a full count nearly as cheap as a sketch, so `approx_count` is exact.
    """
    backlog = unlinked(*read_tables(spark, source, "ledger", "transaction_merchants"))
    counts = backlog.groupBy(name_key(raw_name()).alias("name_key")).agg(
        count("*").alias("approx_count")
    )
    counts = materialize(counts).filter("name_key != ''")
    return counts.filter(
        col("approx_count") >= counts.agg(F.sum("approx_count") * min_share).scalar()
    )
