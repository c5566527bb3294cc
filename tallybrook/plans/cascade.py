"""Merchant matching cascade: exact key match, then fuzzy name match, then web search, then the LLM queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    least,
    length,
    lit,
    struct,
    when,
)

from tallybrook.functions.text import (
    has_text,
    is_redacted,
    name_key,
    raw_name,
    unmasked_base,
)
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.crowds import filter_dense_blocks, is_crowded
from tallybrook.operators.first_come import resolve_claims
from tallybrook.operators.joins import (
    semi_join,
    lookup,
    union_all,
    with_exists_flag,
    anti_join_unique,
)
from tallybrook.operators.keyed import newest_first, top_n_per_key
from tallybrook.operators.similarity_join import closest_pairs, find_similar_pairs
from tallybrook.plans.directory import merchant_id_lookup
from tallybrook.plans.prefixes import with_stripped_prefixes
from tallybrook.session import materialize, stage
from tallybrook.sources.answers import select_best_hits

# Cleaned names shorter than this are excluded from fuzzy matching and web search.
MIN_NAME_LENGTH = 3

# Thresholds and batch sizes for the passes that prune dense blocks of similar names; see `operators.crowds`.
STRICTER_THRESHOLDS = (0.94, 0.89)
QUEUE_HEADS = (1_000, 8_000, 64_000, 512_000)

PASSTHROUGH_COLUMNS = (
    "transaction_id",
    "amount",
    "date",
    "category",
    "personal_finance_category",
)
VERDICT_COLUMNS = ("raw_name", "cleaned_name", "status", "merchant_key", "confidence")

_NEEDS_MATCH = (
    f"NOT (unreadable OR bank_known OR raw_known) AND size >= {MIN_NAME_LENGTH}"
)


def get_probe_keys(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct `probe` keys of the rows' cleaned names, materialized."""
    names = rows.select(raw_name().alias("name")).distinct()
    cleaned = with_stripped_prefixes(names, rules, cleaned=col("name")).filter(
        length("cleaned") >= MIN_NAME_LENGTH
    )
    return materialize(cleaned.select(name_key("cleaned").alias("probe")).distinct())


def _top_matches(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(pairs, "probe", [desc("score"), "merchant_id"], count)


def find_closest_merchants(
    probes: DataFrame, merchants: DataFrame, count: int, lossy: bool = False
) -> DataFrame:
    """Return each probe's `count` most similar merchants (target, merchant_id, score, rank). The oldest wins ties.

    When `count` is 1, exact matches skip the similarity join. If the directory has dense blocks, probes in those
    blocks are searched with stricter thresholds first. A probe with enough matches at a stricter threshold already
    has its top matches, so its many weaker candidates are skipped. These passes never change the result. A `lossy`
    search splits dense blocks itself.
    """
    targets = merchant_id_lookup(merchants, "target")
    resolved_matches = []
    if count == 1:
        exact_matches = probes.join(targets, expr("probe = target"))
        resolved_matches.append(
            exact_matches.selectExpr("*", "1D AS score", "1 AS rank")
        )
        probes = probes.join(targets, expr("probe = target"), "left_anti")

    if not lossy and is_crowded(merchants, "normalized_name"):
        dense_probes = materialize(
            filter_dense_blocks(
                probes, probes.select("probe").union(targets.select("target")), "probe"
            )
        )
        for threshold in STRICTER_THRESHOLDS:
            matches = materialize(
                _top_matches(
                    closest_pairs(
                        dense_probes, targets, count, "merchant_id", threshold
                    ),
                    count,
                )
            )
            resolved_probes = matches.filter(col("rank") == count)
            resolved_matches.append(semi_join(matches, resolved_probes, "probe"))
            dense_probes, probes = (
                anti_join_unique(df, resolved_probes, "probe")
                for df in (dense_probes, probes)
            )
    return union_all(
        [
            _top_matches(
                closest_pairs(probes, targets, count, "merchant_id", lossy=lossy), count
            ),
            *resolved_matches,
        ]
    )


def _with_match_keys(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the raw and cleaned names and a `keys` struct of all matching inputs. Rows with equal keys form one case.

    `bank_key`, `raw_key` and `probe` are the normalized merchant, raw and cleaned names. `size` is the cleaned name's
    length, capped at MIN_NAME_LENGTH. `unreadable` flags fully masked names.
    """
    keys = struct(
        when(has_text("merchant_name"), name_key("merchant_name")).alias("bank_key"),
        name_key("raw_name").alias("raw_key"),
        name_key("cleaned_name").alias("probe"),
        least(length("cleaned_name"), lit(MIN_NAME_LENGTH)).alias("size"),
        ((unmasked_base("raw_name") == "") & is_redacted("raw_name")).alias(
            "unreadable"
        ),
    )
    cleaned = with_stripped_prefixes(
        rows.withColumn("raw_name", raw_name()), rules, cleaned_name=col("raw_name")
    )
    return stage(
        cleaned.select(
            *PASSTHROUGH_COLUMNS, "raw_name", "cleaned_name", keys.alias("keys")
        )
    )


def _unresolved_probes(cases: DataFrame) -> DataFrame:
    return cases.filter(_NEEDS_MATCH).select("probe").distinct()


def _cases(distinct_keys: DataFrame, merchants: DataFrame) -> DataFrame:
    """Flatten each case's `keys` and add `bank_known` and `raw_known`: whether a merchant has that key."""
    cases = distinct_keys.select("*", "keys.*")
    for key_type in ("bank", "raw"):
        existing_keys = merchants.selectExpr(f"normalized_name AS {key_type}_key")
        cases = with_exists_flag(
            cases, existing_keys, f"{key_type}_key", f"{key_type}_known"
        )
    return materialize(cases)


def _search_confidences(search_answers: DataFrame) -> DataFrame:
    return select_best_hits(search_answers, "confidence").selectExpr(
        "query_key AS probe", "confidence AS search_confidence"
    )


def _with_match_evidence(
    cases: DataFrame, closest_matches: DataFrame, searched: DataFrame
) -> DataFrame:
    """Add to each case the `target` key and `score` of its closest merchant, and its `search_confidence`."""
    probe_evidence = closest_matches.select("probe", "target", "score").join(
        searched, "probe", "full"
    )
    return materialize(lookup(cases, probe_evidence, "probe"))


def _with_match_decision(evidence: DataFrame) -> DataFrame:
    status = f"""CASE WHEN unreadable THEN 'skipped'
        WHEN bank_known OR raw_known THEN 'exact'
        WHEN size < 2 THEN 'skipped'
        WHEN size < {MIN_NAME_LENGTH} THEN 'llm_queued'
        WHEN score IS NOT NULL THEN 'fuzzy'
        WHEN search_confidence IS NOT NULL THEN 'search'
        ELSE 'llm_queued' END"""
    key = "WHEN 'exact' THEN if(bank_known, bank_key, raw_key) WHEN 'fuzzy' THEN target WHEN 'search' THEN probe"
    confidence = "WHEN 'exact' THEN 1D WHEN 'fuzzy' THEN score WHEN 'search' THEN search_confidence"
    return evidence.selectExpr("*", f"{status} AS status").selectExpr(
        "*",
        f"CASE status {key} END AS merchant_key",
        f"CASE status {confidence} END AS confidence",
    )


def match_snapshot(
    rows: DataFrame,
    merchants: DataFrame,
    search_answers: DataFrame,
    rules: DataFrame,
    *,
    only: str | None = None,
) -> DataFrame:
    """Match each ledger row against the current directory. Returns PASSTHROUGH_COLUMNS and VERDICT_COLUMNS.

    Set `only` to return a single status. Other rows are then pre-filtered to avoid shuffling them in the final join.
    """
    keyed = _with_match_keys(rows, rules)
    cases = _cases(keyed.select("keys").distinct(), merchants)
    evidence = _with_match_evidence(
        cases,
        find_closest_merchants(_unresolved_probes(cases), merchants, 1),
        _search_confidences(search_answers),
    )
    decisions = _with_match_decision(evidence)
    if only:
        decisions = decisions.filter(col("status") == only)
        keyed = keyed.filter(might_contain_key(decisions, "keys"))
    return lookup(keyed, decisions, "keys", "inner" if only else "left").select(
        *PASSTHROUGH_COLUMNS, *VERDICT_COLUMNS
    )


def match_in_order(
    rows: DataFrame, merchants: DataFrame, search_answers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Like `match_snapshot`, but simulate sequential processing, newest first, where each search creates a merchant.

    Only rows with snapshot status `search` can create a merchant. Each claims its key, and the claim is
    blocked if the row would match a key created earlier. Once the claims are resolved, every row is
    matched again, including the merchants created before its position in the order (`turn`).

    A single similarity join finds both the closest existing merchant and any closer claimable keys. Dense blocks
    need two joins, because the input of each must be pruned first.
    """
    keyed = _with_match_keys(rows, rules)
    first_occurrences = keyed.groupBy("keys").agg(
        F.min(newest_first()).alias("first_turn")
    )
    cases = _cases(first_occurrences, merchants)
    searched = materialize(_search_confidences(search_answers))
    probes = _unresolved_probes(cases)
    claimable_keys = probes.join(searched, "probe").selectExpr("probe AS target")
    targets = materialize(
        merchant_id_lookup(merchants, "target").join(claimable_keys, "target", "full")
    )
    if is_crowded(targets, "target"):
        evidence = _with_match_evidence(
            cases, find_closest_merchants(probes, merchants, 1), searched
        )
        claims = _prune_blocked_claims(_build_claims(evidence))
        similar_keys = materialize(
            _find_similar_claimed_keys(
                _unresolved_probes(evidence.filter("score IS DISTINCT FROM 1")), claims
            )
        )
    else:
        pairs = materialize(closest_pairs(probes, targets, 1, "merchant_id"))
        evidence = _with_match_evidence(
            cases, _top_matches(pairs.filter("merchant_id IS NOT NULL"), 1), searched
        )
        claims = _build_claims(evidence)
        similar_keys = pairs.filter("merchant_id IS NULL").drop("merchant_id")
    created_keys = resolve_claims(_find_blockers(claims, similar_keys))
    with_candidates = lookup(
        keyed,
        materialize(_with_created_merchants(evidence, similar_keys, created_keys)),
        "keys",
    )
    return _with_match_decision(_with_point_in_time_evidence(with_candidates)).select(
        *PASSTHROUGH_COLUMNS, *VERDICT_COLUMNS
    )


def _build_claims(evidence: DataFrame) -> DataFrame:
    search_matches = _with_match_decision(evidence).filter("status = 'search'")
    return search_matches.selectExpr(
        "bank_key", "raw_key", "probe", "first_turn AS turn"
    )


def _find_similar_claimed_keys(rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Return (probe, target, score) for the claimed keys similar to each row's key. Each claim matches itself."""
    return find_similar_pairs(
        rows.select("probe").distinct(), claims.selectExpr("probe AS target").distinct()
    )


def _find_blockers(claims: DataFrame, similar_keys: DataFrame) -> DataFrame:
    """Return (turn, key, blocker) for the keys a claim's row would match, exactly or fuzzily, if they existed."""
    fuzzy = lookup(claims, similar_keys, "probe", "inner").selectExpr(
        "turn", "probe AS key", "target AS blocker"
    )
    exact = claims.selectExpr(
        "turn", "probe", "explode(array(bank_key, raw_key)) AS blocker"
    )
    return fuzzy.union(exact.filter("blocker != probe"))


def _prune_blocked_claims(claims: DataFrame) -> DataFrame:
    """Drop claims blocked by the earliest accepted ones, in growing batches, while dense blocks remain.

    The earliest claims can be resolved independently, and the few accepted ones eliminate most of a dense block.
    """
    for batch_size in QUEUE_HEADS:
        if not is_crowded(claims, "probe"):
            break
        batch = materialize(claims.orderBy("turn").limit(batch_size))
        accepted = resolve_claims(
            _find_blockers(batch, _find_similar_claimed_keys(batch, batch))
        )
        blockers = _find_blockers(
            claims,
            _find_similar_claimed_keys(claims, accepted.selectExpr("key AS probe")),
        )
        conflicts = lookup(
            blockers,
            accepted.selectExpr("key AS blocker", "turn AS since"),
            "blocker",
            "inner",
        )
        claims = materialize(
            anti_join_unique(claims, conflicts.filter("since < turn"), "turn")
        )
    return claims


def _with_created_merchants(
    evidence: DataFrame, similar_keys: DataFrame, created_keys: DataFrame
) -> DataFrame:
    """Add the creation `turn` of each case's bank and raw keys, and `offers`: similar created keys, best first."""
    for key_type in ("bank", "raw"):
        evidence = lookup(
            evidence,
            created_keys.selectExpr(
                f"key AS {key_type}_key", f"turn AS {key_type}_since"
            ),
            f"{key_type}_key",
        )
    # The collected lists stay small: their keys are all similar to the probe, but no two are similar to each other.
    candidates = (
        lookup(
            similar_keys,
            created_keys.selectExpr("key AS target", "turn AS since"),
            "target",
            "inner",
        )
        .groupBy("probe")
        .agg(
            expr(
                "sort_array(collect_list(struct(-score AS rank, since, target, score))) AS offers"
            )
        )
    )
    return lookup(evidence, candidates, "probe")


def _with_point_in_time_evidence(rows: DataFrame) -> DataFrame:
    """Update each row's evidence with the merchants created before its `turn`. Existing merchants win ties."""
    better_candidates = "filter(offers, offer -> offer.since < turn AND offer.score > coalesce(score, 0))"
    known_flags = {
        f"{key_type}_known": expr(
            f"{key_type}_known OR ({key_type}_since < turn) IS TRUE"
        )
        for key_type in ("bank", "raw")
    }
    return (
        rows.withColumn("turn", newest_first())
        .withColumn("offer", expr(f"get({better_candidates}, 0)"))
        .withColumns(
            known_flags
            | {name: coalesce(f"offer.{name}", name) for name in ("target", "score")}
        )
    )
