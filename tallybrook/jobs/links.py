"""Jobs that correct stored transaction-merchant links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, to_json

from tallybrook.functions.text import has_text
from tallybrook.jobs.figures import counts_by
from tallybrook.jobs.invariants import require_no_violations
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.joins import semi_join, anti_join, lookup, anti_join_unique
from tallybrook.operators.keyed import last_per_key
from tallybrook.plans import links as corrections
from tallybrook.plans.cascade import match_snapshot
from tallybrook.plans.directory import LINK_KEY, merchant_id_lookup
from tallybrook.plans.duplicates import find_duplicate_clusters
from tallybrook.plans.ledger import unlinked
from tallybrook.session import materialize, stage
from tallybrook.sources import journal
from tallybrook.sources.quarantine import get_new_quarantine_rows, build_quarantine_rows
from tallybrook.sources.schemas import DECISION_SCHEMA, LEDGER_SCHEMA, conform_to_schema
from tallybrook.sources.store import Store


def _get_survivor_mapping(store: Store) -> DataFrame:
    clusters = find_duplicate_clusters(
        *store.read_all("merchants", "transaction_merchants", "ledger")
    )
    return clusters.select("merchant_id", "survivor_id")


def _validate_links(
    links: DataFrame, previous_links: DataFrame, *, pairs_once: bool = False
) -> None:
    """Raise if a pair rejected in `previous_links` is live, or a linked transaction lacks exactly one primary link.

    If `pairs_once` is true, also raise on duplicate pairs. All violations are found in a single pass over `links`.
    """
    flagged_links = links.selectExpr(
        *LINK_KEY, "true AS is_stored", "stale_reason IS NULL AS is_live", "is_primary"
    )
    rejected_pairs = (
        previous_links.filter("stale_reason = 'rejected'").select(*LINK_KEY).dropna()
    )
    combined_df = flagged_links.unionByName(
        rejected_pairs.withColumn("is_stored", lit(False)), allowMissingColumns=True
    )
    pair_stats = combined_df.groupBy(*LINK_KEY).agg(
        expr("count_if(is_stored) AS copies"),
        expr("any(NOT is_stored) AS was_rejected"),
        expr("sum(if(is_live, int(is_primary <=> 1), NULL)) AS primaries"),
    )
    transaction_stats = pair_stats.groupBy("transaction_id").agg(
        expr(
            f"min(if({pairs_once} AND copies > 1, struct(merchant_id, copies), NULL)) AS doubled"
        ),
        expr(
            "min(if(was_rejected AND primaries IS NOT NULL, merchant_id, NULL)) AS revived_id"
        ),
        expr("sum(primaries) AS primaries"),
    )
    violations = stage(
        transaction_stats.filter(
            "doubled IS NOT NULL OR revived_id IS NOT NULL OR primaries != 1"
        )
    )
    duplicate_pairs = violations.filter("doubled IS NOT NULL").select(
        "transaction_id", "doubled.*"
    )
    require_no_violations(duplicate_pairs, "A pair would be stored twice")
    reactivated_pairs = violations.filter("revived_id IS NOT NULL").selectExpr(
        "transaction_id", "revived_id AS merchant_id"
    )
    require_no_violations(reactivated_pairs, "A rejected pair would be live")
    invalid_primary_counts = violations.filter("primaries != 1").select(
        "transaction_id", "primaries"
    )
    require_no_violations(
        invalid_primary_counts, "A transaction would not have exactly one primary link"
    )


def supersede_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Remap links from duplicate merchants to the surviving merchant, leaving one primary link per transaction.

    Superseded links and orphaned links (missing transaction or merchant) stay in the table, marked as stale. Returns
    each existing link as kept, superseded or orphaned, plus each created link with the ID of its source link. No link
    is created to a business that a reviewer has rejected for that transaction, under any spelling.
    """
    store = Store.for_job(spark, source, output)
    links = store.read("transaction_merchants", with_stale=True)
    remapped_links = corrections.remap_links_to_survivors(
        links, stage(_get_survivor_mapping(store)), store.read("ledger")
    )
    if not dry_run:
        updated_links = corrections.apply_remapped_links(links, remapped_links)
        _validate_links(updated_links, links)
        store.publish(
            "supersede_links",
            replace={"transaction_merchants": updated_links},
            report=[counts_by(remapped_links, "status")],
        )
    link_columns = (
        "merchant_id",
        "transaction_id",
        "raw_name",
        "match_method",
        "confidence",
    )
    return remapped_links.selectExpr(
        "id AS source_link_id", *link_columns, "is_primary", "status", "superseded_by"
    )


class _ReviewDecisions:
    """Loads and validates manual review decisions.

    `judged` holds the validated decision with the highest ID for each transaction, and `applied` the subset to apply.
    The few stored links that a decision may affect are staged once as `affected`; the rest are `unaffected`.
    """

    def __init__(self, store: Store, files: str | None):
        self._store = store
        self._origin = files or "review_decisions"
        self._log = store.read("applied_decisions")
        lines = journal.read_lines(store, "review_decisions", files=files)
        lines = journal.validate_lines(
            lines, isnotnull("decision_id") & has_text("transaction_id"), "missing_id"
        )
        self._lines = materialize(
            journal.validate_lines(
                lines, col("verdict").isin("confirm", "reject"), "unknown_verdict"
            )
        )
        incoming_decisions = journal.get_valid_entries(self._lines).select(
            *DECISION_SCHEMA
        )
        all_decisions = incoming_decisions.union(
            semi_join(self._log, incoming_decisions, "transaction_id").select(
                *DECISION_SCHEMA
            )
        )
        latest_decisions = last_per_key(
            all_decisions,
            "transaction_id",
            struct("decision_id", "verdict", "merchant_id"),
        )
        links = store.read("transaction_merchants", with_stale=True)
        might_have_decision = might_contain_key(incoming_decisions, "transaction_id")
        self.affected = stage(links.filter(might_have_decision))
        self.unaffected = links.filter(~might_have_decision)
        self._used = links.select("id")
        ledger = store.read("ledger").filter(might_have_decision)
        merchants = store.read("merchants")
        self.judged = materialize(
            corrections.validate_decisions(
                latest_decisions, self.affected, ledger, merchants
            )
        )
        valid_decisions = self.judged.filter("problem IS NULL")
        self.applied = store.unseen("applied_decisions", valid_decisions).withColumn(
            "applied_at", store.now
        )

    def decided_links(self, affected_links: DataFrame) -> DataFrame:
        """Return all links of transactions with an applied decision, preserving extra columns in `affected_links`."""
        return corrections.reviewed_links(
            self.applied, affected_links, self._used, self._store.now
        )

    def records(self) -> dict[str, DataFrame]:
        """Return the rows to append to the decision log and the quarantine, keyed by table name."""
        payload = to_json(struct(*DECISION_SCHEMA))
        invalid_decisions = build_quarantine_rows(
            self.judged, "invalid_decisions", "decision_id", payload, "transaction_id"
        )
        malformed_lines = journal.quarantine_invalid_lines(self._lines, self._origin)
        return {
            "applied_decisions": self.applied,
            "quarantine": get_new_quarantine_rows(
                self._store, malformed_lines, invalid_decisions
            ),
        }

    def open_reviews(self) -> DataFrame:
        """Return the queued transactions that have no primary merchant assigned by a decision."""
        decisions = self._log.union(self.applied.select(*self._log.columns))
        resolved_df = last_per_key(decisions, "transaction_id", "decision_id").dropna(
            subset="primary_merchant_id"
        )
        queue = journal.read_entries(self._store, "review_queue").filter(
            has_text("transaction_id")
        )
        return anti_join_unique(
            last_per_key(queue, "transaction_id", "line_id"),
            resolved_df,
            "transaction_id",
        )


def apply_review_decisions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    decision_files: str | None = None,
) -> DataFrame:
    """Apply manual confirmations and rejections to the links, and publish the remaining queue as `open_reviews`.

    Decisions (decision_id, transaction_id, verdict 'confirm' or 'reject', merchant_id) are read from the JSON Lines
    `decision_files` if given, otherwise from the `review_decisions` journal. Only the highest decision_id per
    transaction, including earlier runs, takes effect, and it is applied once. A confirmed link becomes the only
    primary link; a rejected link is marked stale and the next best link is promoted. Malformed and invalid decisions
    are quarantined, and applied ones are logged in `applied_decisions`. Returns each reviewed transaction with an
    outcome of confirmed, rejected or invalid.
    """
    store = Store.for_job(spark, source, output)
    review = _ReviewDecisions(store, decision_files)
    store.publish(
        "apply_review_decisions",
        upsert={"transaction_merchants": review.decided_links(review.affected)},
        append=review.records(),
        replace={"open_reviews": review.open_reviews()},
        report=[counts_by(review.judged, "outcome")],
    )
    decision_columns = (
        "transaction_id",
        "decision_id",
        "verdict",
        "merchant_id",
        "was_linked",
        "outcome",
    )
    return review.judged.selectExpr(
        *decision_columns,
        "primary_merchant_id",
        "primary_merchant_id IS NULL AS still_queued",
    )


def _match_to_survivors(
    store: Store, links: DataFrame, survivor_mapping: DataFrame
) -> DataFrame:
    """Build primary links for transactions with no live link by matching on name, excluding rejected businesses."""
    ledger, merchants, rules = store.read_all("ledger", "merchants", "rule_entries")
    transaction_names = ledger.select("transaction_id", "name", "merchant_name")
    unlinked_df = conform_to_schema(
        unlinked(transaction_names, links.filter("stale_reason IS NULL")), LEDGER_SCHEMA
    )
    matched_df = match_snapshot(
        unlinked_df, merchants, store.empty("search_answers"), rules
    )
    survivor_lookup = merchant_id_lookup(merchants, "merchant_key").join(
        survivor_mapping, "merchant_id"
    )
    excluded_pairs = corrections.barred_pairs(links, survivor_mapping)
    allowed_matches = anti_join_unique(
        lookup(matched_df, survivor_lookup, "merchant_key", "inner"),
        excluded_pairs,
        excluded_pairs.columns,
    )
    link_exprs = (
        "survivor_id AS merchant_id",
        "raw_name",
        "status AS match_method",
        "confidence",
        "1 AS is_primary",
    )
    return allowed_matches.selectExpr("transaction_id", *link_exprs).withColumn(
        "created_at", store.now
    )


def curate_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    decision_files: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Run full link maintenance: apply review decisions, merge duplicate merchants, and match unlinked transactions.

    The first two steps correspond to `apply_review_decisions` and `supersede_links`. Each transaction without a live
    link is then exact- or fuzzy-matched to a surviving merchant. A rejection excludes every spelling of that business.
    The table is deduplicated by pair, validated and published in one commit, so an interrupted job is safe to rerun.
    Returns each pair with its `status` and `origin` (the step that produced it): stored, review, merge or match.
    """
    store = Store.for_job(spark, source, output)
    # Deduplicate the mapping so a merchant stored twice cannot fan out its links: settled links skip deduplication.
    survivor_mapping = stage(_get_survivor_mapping(store).distinct())
    review = _ReviewDecisions(store, decision_files)
    affected_links, unaffected_links = (
        df.withColumn("origin", lit("stored"))
        for df in (review.affected, review.unaffected)
    )
    decided_links = review.decided_links(affected_links).fillna({"origin": "review"})
    undecided_links = anti_join(
        affected_links, review.applied, "transaction_id"
    ).unionByName(unaffected_links)
    reviewed_links = stage(
        decided_links.select(*affected_links.columns).unionByName(undecided_links)
    )

    remapped_links = corrections.remap_links_to_survivors(
        reviewed_links, survivor_mapping, store.read("ledger")
    )
    remapped_links = remapped_links.withColumn(
        "origin", expr("if(status = 'created', 'merge', origin)")
    )
    # Most links are settled by now: no later step can add links to their transaction, so they skip those steps.
    settled_links = remapped_links.filter("is_settled").select(*reviewed_links.columns)
    max_id_df = materialize(reviewed_links.agg(F.max("id").alias("id")))
    merged_links = stage(
        corrections.apply_remapped_links(
            reviewed_links, remapped_links.filter("NOT is_settled"), max_id_df
        )
    )

    new_links = _match_to_survivors(
        store, merged_links.union(settled_links), survivor_mapping
    ).withColumn("origin", lit("match"))
    combined_links = corrections.with_added_links(
        merged_links, new_links, max_id_df.union(merged_links.select("id"))
    )
    precedence = expr(
        "struct(NOT stale_reason <=> 'rejected', -is_primary, stale_reason, id)"
    )
    updated_links = stage(
        corrections.deduplicate_links(combined_links, precedence)
    ).unionByName(settled_links)
    _validate_links(updated_links, reviewed_links, pairs_once=True)
    pairs = updated_links.selectExpr(
        *LINK_KEY, "coalesce(stale_reason, 'live') AS status", "origin", "is_primary"
    )
    if not dry_run:
        store.publish(
            "curate_links",
            replace={
                "transaction_merchants": updated_links,
                "open_reviews": review.open_reviews(),
            },
            append=review.records(),
            report=[counts_by(pairs, "status"), counts_by(pairs, "origin")],
        )
    return pairs
