"""Reconcile the charges in alert emails against the transactions reported by the bank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    date_add,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
)

from tallybrook.defaults import FEED_LAG_DAYS
from tallybrook.functions.money import explode_nearby_amounts
from tallybrook.operators.joins import semi_join, lookup, salted_join, with_exists_flag
from tallybrook.operators.keyed import top_n_per_key
from tallybrook.plans.ledger import summarize_activity, with_connection
from tallybrook.session import materialize

AMOUNT_JOIN_KEYS = ["item_id", "amount"]
DAY_JOIN_KEYS = ["item_id", "date"]
# Transaction columns that may contain a card's mask (its last digits).
_MASK_SEARCH_COLUMNS = ("name", "account_id")


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select("alert_id", "item_id", "mask", "amount", "date").distinct()


def _explode_candidate_amounts(alerts: DataFrame) -> DataFrame:
    """Explode each alert into one row per candidate `amount`, prefixing its own mask, amount and date with `alert_`."""
    renamed = alerts.withColumnsRenamed(
        {name: f"alert_{name}" for name in ("mask", "amount", "date")}
    )
    return renamed.withColumn("amount", explode_nearby_amounts("alert_amount"))


def _charges_with_connection(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    return with_connection(
        ledger.select("transaction_id", "account_id", "amount", "date"),
        accounts,
        "mask",
    )


def amount_matches(
    alerts: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each alert to the transactions on its connection whose amount is within tolerance."""
    candidates = _explode_candidate_amounts(deduplicate_alerts(alerts))
    return salted_join(
        candidates,
        semi_join(
            _charges_with_connection(ledger, accounts), candidates, AMOUNT_JOIN_KEYS
        ),
        AMOUNT_JOIN_KEYS,
    ).selectExpr(
        "alert_id",
        "transaction_id",
        "cast(amount - alert_amount AS decimal(18,2)) AS amount_gap",
        "datediff(date, alert_date) AS day_gap",
        "coalesce(mask = alert_mask, false) AS same_mask",
    )


def verify_alerts(
    alerts: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one verdict per alert, with its evidence. The ledger is pre-aggregated by amount and day before the join."""
    alerts = deduplicate_alerts(alerts)
    charges = _charges_with_connection(ledger, accounts)
    candidates = _explode_candidate_amounts(alerts)
    charge_counts = materialize(
        semi_join(charges, candidates, AMOUNT_JOIN_KEYS)
        .groupBy(*AMOUNT_JOIN_KEYS, "date", "mask")
        .agg(
            F.count("*").alias("charges"),
            F.min("transaction_id").alias("transaction_id"),
        )
    )
    amount_match_counts = (
        lookup(
            candidates,
            charge_counts.groupBy(*AMOUNT_JOIN_KEYS).agg(
                F.sum("charges").alias("charges")
            ),
            AMOUNT_JOIN_KEYS,
            "inner",
        )
        .groupBy("alert_id")
        .agg(F.sum("charges").alias("amount_matches"))
    )
    best_matches = (
        lookup(
            candidates.withColumnRenamed("alert_date", "date"),
            charge_counts,
            [*AMOUNT_JOIN_KEYS, "date"],
            "inner",
        )
        .filter("alert_mask IS NULL OR alert_mask = mask")
        .groupBy("alert_id")
        .agg(
            expr(
                "min_by(transaction_id, struct(abs(amount - alert_amount), transaction_id)) AS transaction_id"
            )
        )
    )
    daily_counts = (
        semi_join(charges, alerts, DAY_JOIN_KEYS)
        .groupBy(*DAY_JOIN_KEYS)
        .agg(F.count("*").alias("same_day_count"))
    )
    freshness = (
        with_connection(summarize_activity(ledger, "account_id"), accounts)
        .groupBy("item_id")
        .agg(F.max("last_date").alias("ledger_last_date"))
    )
    evidence = with_exists_flag(alerts, accounts, ["item_id", "mask"], "mask_known")
    evidence = lookup(
        lookup(evidence, daily_counts, DAY_JOIN_KEYS), freshness, "item_id"
    )
    evidence = evidence.join(amount_match_counts, "alert_id", "left").join(
        best_matches, "alert_id", "left"
    )
    verdict_expr = """CASE WHEN item_id IS NULL OR amount IS NULL OR date IS NULL THEN 'incomplete'
        WHEN transaction_id IS NOT NULL THEN 'confirmed'
        WHEN ledger_last_date IS NULL OR ledger_last_date < date THEN 'stale_ledger'
        WHEN mask IS NOT NULL AND NOT mask_known THEN 'mask_mismatch'
        ELSE 'not_found' END"""
    return evidence.fillna(0, ["amount_matches", "same_day_count"]).selectExpr(
        "alert_id",
        f"{verdict_expr} AS verdict",
        *(
            "transaction_id",
            "ledger_last_date",
            "amount_matches",
            "same_day_count",
            "mask_known",
        ),
    )


def match_alerts_to_feed(alerts: DataFrame, charges: DataFrame) -> DataFrame:
    """Join each alert to the feed charges that match its amount within the feed's usual lag."""
    delays = explode(sequence(lit(0), lit(FEED_LAG_DAYS))).alias("delay")
    candidates = (
        _explode_candidate_amounts(alerts)
        .select("*", delays)
        .withColumn("date", date_add("alert_date", "delay"))
    )
    # Key each charge by both its mask and a null mask, so the equi-join produces only valid matches.
    keyed_charges = charges.selectExpr(
        "*", "explode(array_distinct(array(array(mask), array(string(NULL))))) AS card"
    )
    matches = salted_join(
        candidates.withColumn("card", array("alert_mask")),
        keyed_charges,
        [*AMOUNT_JOIN_KEYS, "date", "card"],
    )
    return matches.selectExpr(
        "alert_id",
        "transaction_id",
        "item_id",
        "alert_amount AS amount",
        "alert_date AS date",
    )


def top_transactions_on_alert_day(
    alerts: DataFrame, ledger: DataFrame, accounts: DataFrame, count: int
) -> DataFrame:
    """Join each alert to the `count` largest charges or refunds on its connection on the alert date."""
    alerts = deduplicate_alerts(alerts).select("alert_id", *DAY_JOIN_KEYS)
    same_day_transactions = semi_join(
        with_connection(ledger, accounts, "mask"), alerts, DAY_JOIN_KEYS
    )
    top_transactions = top_n_per_key(
        same_day_transactions,
        DAY_JOIN_KEYS,
        [F.abs("amount").desc(), "transaction_id"],
        count,
    )
    return lookup(alerts, top_transactions, DAY_JOIN_KEYS, "inner").select(
        "alert_id",
        "rank",
        "transaction_id",
        "mask",
        "amount",
        "name",
        "merchant_name",
        "pending",
    )


def _find_mask_mentions(
    alerts: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return transactions whose name or account id contains an `alert_mask` of their connection, one row per mask.

    Texts are split into mask-length n-grams and equi-joined, which avoids a cross join between a busy
    connection's masks and transactions.
    """
    masks = alerts.filter("alert_mask != ''").select("item_id", "alert_mask").distinct()
    initials_by_length = masks.groupBy(
        "item_id", length("alert_mask").alias("size")
    ).agg(collect_set(left("alert_mask", lit(1))).alias("initials"))
    ngram_exprs = (
        f"regexp_extract_all(coalesce({column}, ''), '(?s)(?=(.{{' || size || '}}))')"
        for column in _MASK_SEARCH_COLUMNS
    )
    candidate_ngrams = f"filter(concat({', '.join(ngram_exprs)}), string -> array_contains(initials, left(string, 1)))"
    transactions = lookup(
        lookup(ledger, accounts, "account_id", "inner"),
        initials_by_length,
        "item_id",
        "inner",
    )
    return semi_join(
        transactions.selectExpr(
            "*", f"explode(array_distinct({candidate_ngrams})) AS alert_mask"
        ),
        masks,
        masks.columns,
    )


def find_card_evidence(
    alerts: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each alert to its connection's credit cards and the transactions that mention its mask.

    An alert with neither gets a single row of kind 'none'.
    """
    alert_masks = deduplicate_alerts(alerts).selectExpr(
        "alert_id", "item_id", "mask AS alert_mask"
    )
    account_details = accounts.selectExpr(
        "account_id",
        "item_id",
        "type",
        "official_name",
        "mask AS account_mask",
        "subtype",
    )
    cards = account_details.filter("type = 'credit'").selectExpr(
        "*", "'card' AS kind", "account_id AS evidence_id"
    )
    transactions = ledger.selectExpr(
        "'mention' AS kind",
        "transaction_id AS evidence_id",
        *_MASK_SEARCH_COLUMNS,
        "amount",
        "date",
    )
    evidence = salted_join(alert_masks, cards, "item_id").unionByName(
        salted_join(
            alert_masks,
            _find_mask_mentions(alert_masks, transactions, account_details),
            ["item_id", "alert_mask"],
        ),
        allowMissingColumns=True,
    )
    alert_verdicts = alert_masks.join(
        verify_alerts(alerts, ledger, accounts).select("alert_id", "verdict"),
        "alert_id",
    )
    return lookup(alert_verdicts, evidence.drop("alert_mask"), "alert_id").selectExpr(
        "alert_id",
        "coalesce(kind, 'none') AS kind",
        "coalesce(evidence_id, '') AS evidence_id",
        *("alert_mask", "verdict", "official_name", "account_mask", "subtype"),
        "coalesce(account_mask = alert_mask, false) AS same_mask",
        *("name", "amount", "date"),
    )
