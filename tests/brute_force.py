"""Brute-force Python reference implementations of the matching rules, used to verify the Spark plans."""

from __future__ import annotations

import re
from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import combinations

from tallybrook.cross_check import load_sql
from tests.support import run_sql


def query_rows(source_dir: str, sql: str) -> list[dict]:
    return run_sql(sql, source_dir).to_pylist()


def key(text: str) -> str:
    return " ".join(re.sub(r"[^a-z0-9\s]", "", text.lower()).split())


@cache
def score(probe: str, target: str) -> float:
    return SequenceMatcher(None, probe, target, autojunk=False).ratio()


def similar(probes, targets, threshold: float = 0.85) -> list[tuple[str, str, float]]:
    return sorted(
        (a, b, score(a, b)) for a in probes for b in targets if score(a, b) > threshold
    )


def read_merchant_keys(source_dir: str) -> dict[int, str]:
    return {
        row["id"]: row["normalized_name"]
        for row in query_rows(source_dir, "FROM merchants ORDER BY id")
    }


def read_cleaned_rows(source_dir: str, relation: str) -> list[dict]:
    cleaned_sql = load_sql("clean_descriptors")
    return query_rows(
        source_dir,
        f"FROM ({relation}) JOIN ({cleaned_sql}) USING (transaction_id) ORDER BY date DESC NULLS LAST, 1",
    )


def rank_matches(source_dir: str, relation: str) -> dict[str, list[tuple[int, float]]]:
    """Map each probe from the ledger rows in `relation` to its (merchant id, score) pairs above the threshold, best first."""
    merchant_keys = read_merchant_keys(source_dir)
    probes = {
        key(row["stripped"])
        for row in read_cleaned_rows(source_dir, relation)
        if len(row["stripped"]) >= 3
    }
    scores = {
        probe: [
            (merchant_id, score(probe, name))
            for merchant_id, name in merchant_keys.items()
        ]
        for probe in probes
    }
    return {
        probe: sorted((m for m in candidates if m[1] > 0.85), key=lambda m: -m[1])
        for probe, candidates in scores.items()
    }


def run_match_cascade(source_dir: str, in_order: bool) -> list[tuple]:
    """Return (transaction_id, status, merchant_key, confidence, merchant_is_new) for each unlinked transaction."""
    known_keys = list(read_merchant_keys(source_dir).values())
    stored_keys = set(known_keys)
    search_scores = {
        row["query_key"]: row["confidence"]
        for row in query_rows(source_dir, load_sql("score_search_answers"))
    }
    descriptor_keys = query_rows(source_dir, load_sql("descriptor_keys"))
    redacted_ids = {
        row["transaction_id"]
        for row in descriptor_keys
        if row["redacted"] and not row["base"]
    }

    def match_transaction(row: dict) -> tuple[str, str | None, float | None]:
        exact_matches = [
            key(text)
            for text in (row["merchant_name"], row["raw_name"])
            if text and key(text) in known_keys
        ]
        if row["transaction_id"] in redacted_ids or (
            not exact_matches and len(row["stripped"]) < 2
        ):
            return "skipped", None, None
        if exact_matches:
            return "exact", exact_matches[0], 1.0
        probe = key(row["stripped"])
        best_match = max(known_keys, key=lambda name: score(probe, name), default=None)
        if (
            len(row["stripped"]) > 2
            and best_match is not None
            and score(probe, best_match) > 0.85
        ):
            return "fuzzy", best_match, score(probe, best_match)
        if len(row["stripped"]) > 2 and probe in search_scores:
            return "search", probe, search_scores[probe]
        return "llm_queued", None, None

    results = []
    for row in read_cleaned_rows(source_dir, load_sql("unlinked")):
        status, merchant_key, confidence = match_transaction(row)
        if status == "search" and in_order:
            known_keys.append(merchant_key)
        results.append(
            (
                row["transaction_id"],
                status,
                merchant_key,
                confidence,
                merchant_key not in stored_keys | {None},
            )
        )
    return sorted(results)


def groups(nodes, edges) -> list[list]:
    """Return the connected components as sorted lists of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(component)
        for node, component in components.items()
        if node == min(component)
    )


def compute_clusters(source_dir: str) -> list[tuple[int, int, int, int]]:
    """Return (merchant_id, cluster_id, cluster_size, survivor_id) for each merchant."""
    merchant_keys = read_merchant_keys(source_dir)
    link_counts = Counter(
        row["merchant_id"]
        for row in query_rows(source_dir, "FROM transaction_merchants")
    )
    majority_entity_sql = """SELECT merchant_id, merchant_entity_id FROM transaction_merchants JOIN ledger USING (transaction_id)
        GROUP BY 1, 2 QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY merchant_id)"""
    entity_ids = {
        row["merchant_id"]: row["merchant_entity_id"]
        for row in query_rows(source_dir, majority_entity_sql)
    }
    edges = [
        (a, b)
        for a, b in combinations(merchant_keys, 2)
        if (entity_ids.get(a) is not None and entity_ids.get(a) == entity_ids.get(b))
        or score(merchant_keys[a], merchant_keys[b]) > 0.85
    ]
    return sorted(
        (
            merchant_id,
            cluster[0],
            len(cluster),
            max(cluster, key=link_counts.__getitem__),
        )
        for cluster in groups(merchant_keys, edges)
        for merchant_id in cluster
    )
