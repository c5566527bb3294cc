"""Correct links by remapping them from duplicate merchants and applying manual review decisions.

Links are only ever soft-deleted: an invalidated link gets a `stale_reason`, and readers filter it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from tallybrook.functions.text import raw_name
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    union_all,
    with_exists_flag,
)
from tallybrook.operators.keyed import first_per_key, with_surrogate_ids
from tallybrook.plans.directory import LINK_KEY, build_primary_links
from tallybrook.session import stage

_CONFIDENCE_ORDER = "confidence IS NULL, -confidence, merchant_id, id"
_SURVIVOR_LINK_KEY = ["transaction_id", "survivor_id"]
_IS_FIRST_PER_PAIR = f"row_number() OVER (PARTITION BY transaction_id, merchant_id ORDER BY {_CONFIDENCE_ORDER}) = 1"


def barred_pairs(links: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return the (transaction_id, survivor_id) pairs where a reviewer rejected the survivor or a duplicate of it."""
    rejected = links.filter("stale_reason = 'rejected'").select(*LINK_KEY)
    return lookup(rejected, survivors, "merchant_id", "inner").select(
        *_SURVIVOR_LINK_KEY
    )


def with_added_links(
    links: DataFrame, new_links: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Upsert `new_links` into `links`, which includes stale links. The new pairs must not already be active.

    Each new link gets an unused id. If its pair exists as a stale link, that link is reactivated, not duplicated.
    If `links` is a subset of the table, `used_ids` must hold the maximum `id` of the full table.
    """
    stale = links.filter("stale_reason IS NOT NULL")
    numbered = stage(
        with_surrogate_ids(
            new_links,
            LINK_KEY,
            "id",
            links.select("id") if used_ids is None else used_ids,
        )
    )
    reactivated = stale.join(numbered.select(*LINK_KEY), LINK_KEY, "left_semi")
    reused_ids = stage(
        reactivated.groupBy(*LINK_KEY).agg(F.min("id").alias("earlier_id"))
    )
    upserts = numbered.join(reused_ids, LINK_KEY, "left").withColumn(
        "id", coalesce("earlier_id", "id")
    )
    unchanged = links.filter("stale_reason IS NULL").unionByName(
        anti_join(stale, reused_ids, LINK_KEY)
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        *links.columns
    )


def _build_survivor_copies(links: DataFrame) -> DataFrame:
    superseded = links.filter("status = 'superseded'")
    return superseded.withColumns(
        {"merchant_id": col("survivor_id"), "status": lit("created")}
    )


def _with_winners(classified: DataFrame, barred: DataFrame) -> DataFrame:
    """Append one link copy per survivor that needs it, and add `winner_id`, the id of each transaction's primary link."""
    candidates = classified.filter("status != 'orphaned'")
    priority = expr(f"struct(NOT is_primary <=> 1, {_CONFIDENCE_ORDER})")
    kept_first = struct(col("status") != "kept", priority)
    top_links = first_per_key(
        candidates, _SURVIVOR_LINK_KEY, kept_first, F.min(priority).alias("merit")
    )
    top_links = with_exists_flag(top_links, barred, _SURVIVOR_LINK_KEY, "is_barred")
    top_links = top_links.filter("status = 'kept' OR NOT is_barred").drop("is_barred")
    winners = top_links.groupBy("transaction_id").agg(
        min_by("id", "merit").alias("winner_id")
    )
    return lookup(
        classified.unionByName(_build_survivor_copies(top_links.drop("merit"))),
        winners,
        "transaction_id",
    )


def _multi_link_or_orphan_transactions(
    links: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the transactions that have multiple links, counting stale ones, or are missing from the ledger."""
    all_ids = links.selectExpr("transaction_id", "true AS is_link").union(
        ledger.selectExpr("transaction_id", "false")
    )
    transactions = all_ids.groupBy("transaction_id").agg(
        expr("any(NOT is_link) AS in_ledger"), expr("count_if(is_link) AS link_count")
    )
    return stage(transactions.filter("link_count > 1 OR NOT in_ledger"))


def _with_link_counts(active_links: DataFrame, multi_or_orphan: DataFrame) -> DataFrame:
    """Add `link_count` and `in_ledger` to each link. Only links flagged `may_be_unusual` go through the join."""
    joined = lookup(
        active_links.filter("may_be_unusual"), multi_or_orphan, "transaction_id"
    )
    df = joined.unionByName(
        active_links.filter("NOT may_be_unusual"), allowMissingColumns=True
    )
    return df.withColumn(
        "in_ledger", coalesce("in_ledger", isnotnull("transaction_id"))
    ).fillna(1, "link_count")


def remap_links_to_survivors(
    links: DataFrame, survivors: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each active link with its `status`, plus copies that remap superseded links to the surviving merchant.

    A link is 'orphaned' if its transaction or merchant is missing, 'kept' if its merchant survives, and otherwise
    'superseded'. A copy has status 'created' and the original's id. A transaction's single primary link points to
    the survivor of its best link. `links` must include stale links, since no copy is created for `barred_pairs`.
    Only transactions with multiple links need ranking. Most links are the only one of their transaction and keep
    their merchant, so the rest are staged separately and queries for stale links or copies scan only those.
    `is_settled` marks kept links whose transaction has no other; filtering on it reads only one side of the union.
    """
    status = """CASE WHEN survivor_id IS NULL OR NOT in_ledger THEN 'orphaned'
        WHEN survivor_id = merchant_id THEN 'kept' ELSE 'superseded' END"""
    multi_or_orphan = _multi_link_or_orphan_transactions(links, ledger)
    active_links = lookup(
        links.filter("stale_reason IS NULL"), survivors, "merchant_id"
    )
    flagged = stage(
        active_links.withColumn(
            "may_be_unusual", might_contain_key(multi_or_orphan, "transaction_id")
        )
    )
    is_settled = expr(
        "(NOT may_be_unusual AND transaction_id IS NOT NULL AND survivor_id = merchant_id) IS TRUE"
    )
    settled = flagged.filter(is_settled).selectExpr(
        "*", "true AS in_ledger", "1L AS link_count", "'kept' AS status"
    )
    classified = stage(
        _with_link_counts(
            stage(flagged.filter(~is_settled)), multi_or_orphan
        ).withColumn("status", expr(status))
    )
    single_links = classified.filter("link_count = 1").withColumn(
        "winner_id", col("id")
    )
    multi_links = stage(
        _with_winners(
            classified.filter("link_count > 1"), barred_pairs(links, survivors)
        )
    )
    updates = {
        "is_primary": expr("int(status IN ('kept', 'created') AND id = winner_id)"),
        "stale_reason": expr("if(status IN ('orphaned', 'superseded'), status, NULL)"),
        "superseded_by": expr("if(status = 'superseded', survivor_id, NULL)"),
    }
    unsettled = union_all(
        [single_links, _build_survivor_copies(single_links), multi_links]
    ).withColumn("is_settled", lit(False))
    moved = unsettled.unionByName(
        settled.selectExpr("*", "id AS winner_id", "true AS is_settled")
    )
    return moved.drop("link_count", "may_be_unusual").withColumns(updates)


def apply_remapped_links(
    links: DataFrame, moved: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Return the link table with its active links replaced by `moved`, the output of `remap_links_to_survivors`.

    If `moved` is a subset of that output, `used_ids` must hold the maximum `id` of the full table.
    """
    existing = links.filter("stale_reason IS NOT NULL").union(
        moved.filter("status != 'created'").select(*links.columns)
    )
    return with_added_links(existing, moved.filter("status = 'created'"), used_ids)


def deduplicate_links(links: DataFrame, precedence: Column) -> DataFrame:
    """Keep the link with the lowest `precedence` per pair. Only links with a duplicate key hash are shuffled in full."""
    hashed = links.withColumn("pair_hash", xxhash64(*LINK_KEY))
    duplicate_hashes = stage(
        hashed.groupBy("pair_hash").count().filter("count > 1").select("pair_hash")
    )
    unique, duplicates = (
        lookup(hashed, duplicate_hashes, "pair_hash", how).drop("pair_hash")
        for how in ("left_anti", "left_semi")
    )
    return first_per_key(duplicates, LINK_KEY, precedence).unionByName(unique)


def validate_decisions(
    decisions: DataFrame, links: DataFrame, ledger: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add `was_linked`, `problem`, `outcome` and `primary_merchant_id` to `decisions` (one row per transaction).

    `links` must contain all links of these transactions, including stale ones. After a rejection, the remaining
    link with the highest confidence becomes primary.
    """
    decided_pairs = decisions.selectExpr("transaction_id", "merchant_id AS decided_id")
    active_links = lookup(
        links.filter("stale_reason IS NULL"), decided_pairs, "transaction_id", "inner"
    )
    runners_up = (
        semi_join(
            active_links.filter("merchant_id != decided_id"),
            merchants.selectExpr("id AS merchant_id"),
            "merchant_id",
        )
        .groupBy("transaction_id")
        .agg(expr(f"min_by(merchant_id, struct({_CONFIDENCE_ORDER})) AS runner_up"))
    )
    raw_names = ledger.select("transaction_id", raw_name().alias("raw_name"))
    df = decisions.join(raw_names, "transaction_id", "left").join(
        runners_up, "transaction_id", "left"
    )
    df = with_exists_flag(
        df, merchants.selectExpr("id AS merchant_id"), "merchant_id", "in_directory"
    )
    problem = "CASE WHEN raw_name IS NULL THEN 'unknown_transaction' WHEN NOT in_directory THEN 'unknown_merchant' END"
    return with_exists_flag(df, links, LINK_KEY, "was_linked").selectExpr(
        "*",
        f"{problem} AS problem",
        "if(problem IS NULL, if(verdict = 'confirm', 'confirmed', 'rejected'), 'invalid') AS outcome",
        "CASE outcome WHEN 'confirmed' THEN merchant_id WHEN 'rejected' THEN runner_up END AS primary_merchant_id",
    )


def reviewed_links(
    valid_decisions: DataFrame, links: DataFrame, used_ids: DataFrame, now: Column
) -> DataFrame:
    """Apply `valid_decisions` and return all links of the affected transactions.

    `links` must contain all links of these transactions, and `used_ids` the `id` of every stored link. A rejected
    pair that was never linked gets a stale link as a tombstone, so that no later job creates it.
    """
    missing = valid_decisions.filter("NOT was_linked").selectExpr(
        "*", "'manual' AS method", "1D AS confidence"
    )
    new_links = build_primary_links(
        missing, links.unionByName(used_ids, allowMissingColumns=True), now
    )
    outcomes = valid_decisions.selectExpr(
        "transaction_id", "merchant_id AS decided_id", "outcome", "primary_merchant_id"
    )
    df = lookup(
        links.unionByName(new_links, allowMissingColumns=True),
        outcomes,
        "transaction_id",
        "inner",
    )
    is_decided = col("merchant_id") == col("decided_id")
    return df.withColumns(
        {
            "is_primary": expr(
                f"int(merchant_id <=> primary_merchant_id AND {_IS_FIRST_PER_PAIR})"
            ),
            "stale_reason": when(
                is_decided, nullif("outcome", lit("confirmed"))
            ).otherwise(df.stale_reason),
            "reviewed_at": when(is_decided, now).otherwise(col("reviewed_at")),
        }
    )


def reassign_links(changes: DataFrame, links: DataFrame, now: Column) -> DataFrame:
    """Reassign each transaction in `changes` to its `merchant_id`, or unlink it if null, and return all its links.

    `changes` also provides raw_name, method and confidence for links that must be created. `links` must include
    stale links. Links to other merchants become superseded, or orphaned if there is no new merchant.
    """
    affected = links.filter(might_contain_key(changes, "transaction_id"))
    new_links = build_primary_links(anti_join(changes, affected, LINK_KEY), links, now)
    targets = changes.selectExpr("transaction_id", "merchant_id AS target_id")
    df = lookup(
        affected.unionByName(new_links, allowMissingColumns=True),
        targets,
        "transaction_id",
        "inner",
    )
    null_if_target = "if(merchant_id <=> target_id, NULL, {})".format
    updates = {
        "is_primary": f"int(merchant_id <=> target_id AND {_IS_FIRST_PER_PAIR})",
        "stale_reason": null_if_target(
            "coalesce(stale_reason, nvl2(target_id, 'superseded', 'orphaned'))"
        ),
        "superseded_by": null_if_target("nvl2(stale_reason, superseded_by, target_id)"),
    }
    return df.withColumns({name: expr(sql) for name, sql in updates.items()})
