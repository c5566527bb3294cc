"""Jobs that populate the rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, posexplode

from tallybrook.jobs.figures import counts_by
from tallybrook.operators.joins import anti_join, union_all, with_exists_flag
from tallybrook.operators.keyed import get_max_id, last_per_key, with_surrogate_ids
from tallybrook.plans.rule_mining import mine_category_codes, mine_processor_prefixes
from tallybrook.session import materialize
from tallybrook.sources.starter_rules import STARTER_RULES
from tallybrook.sources.store import Store


def _read_stored_rules(store: Store) -> DataFrame:
    """Read the stored rules, or return an empty DataFrame if the table does not exist.

    Other jobs require this table, but the jobs in this module bootstrap it.
    """
    return (
        store.read("rule_entries")
        if store.file_sets("rule_entries")
        else store.empty("rule_entries")
    )


def _publish_rules(store: Store, job_name: str, rules: DataFrame) -> DataFrame:
    store.publish(
        job_name, replace={"rule_entries": rules}, report=[counts_by(rules, "rule_set")]
    )
    return store.read("rule_entries")


def install_starter_rules(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Seed each empty rule set with its starter rules. Returns all rules."""
    store = Store.for_job(spark, source, output)
    stored_rules = _read_stored_rules(store)
    entries = [
        (name, *entry)
        for name, rule_set in STARTER_RULES.items()
        for entry in rule_set.items()
    ]
    starter_rules = spark.createDataFrame(
        [(rule_id, *entry) for rule_id, entry in enumerate(entries, 1)],
        "rule_id bigint, rule_set string, term string, maps_to string",
    ).withColumn("rule_id", col("rule_id") + get_max_id(stored_rules.select("rule_id")))
    new_rules = anti_join(starter_rules, stored_rules, "rule_set")
    return _publish_rules(
        store,
        "install_starter_rules",
        stored_rules.unionByName(new_rules, allowMissingColumns=True),
    )


def import_dictionary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    file: str,
    rule_set: str = "name_mapping",
) -> DataFrame:
    """Upsert rules from a JSON file containing a single object, such as {"raw name": "merchant name"}.

    Intended for dictionary rule sets, where rule order does not matter. Returns all rules.
    """
    store = Store.for_job(spark, source, output)
    stored_rules = _read_stored_rules(store)
    parsed_json = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    entries = spark.read.text(file, wholetext=True).select(
        posexplode(parsed_json).alias("place", "term", "maps_to")
    )
    latest_entries = last_per_key(entries, "term", "place").select(
        lit(rule_set).alias("rule_set"), "term", "maps_to"
    )
    imported_rules = with_surrogate_ids(
        latest_entries, "term", "rule_id", stored_rules.select("rule_id")
    )
    unchanged_rules = anti_join(stored_rules, latest_entries, ["rule_set", "term"])
    return _publish_rules(
        store,
        "import_dictionary",
        unchanged_rules.unionByName(imported_rules, allowMissingColumns=True),
    )


def derive_starter_rules(
    spark: SparkSession, source: str, output: str | None = None, *, min_support: int = 3
) -> DataFrame:
    """Mine payment processor prefixes and category code mappings from the ledger as proposals for manual review.

    A prefix must precede the names of at least `min_support` known merchants, and a code mapping must occur in
    at least `min_support` transactions. `rule_proposals` is overwritten with the terms missing from the stored
    rules; it uses the `rule_entries` schema and IDs that do not collide with that table's. Returns all derived
    terms, including known ones.
    """
    store = Store.for_job(spark, source, output)
    (ledger, merchants), stored_rules = store.read_all(
        "ledger", "merchants"
    ), _read_stored_rules(store)
    mined_by_rule_set = {
        "processor": mine_processor_prefixes(ledger, merchants),
        "mcc": mine_category_codes(ledger),
    }
    terms = union_all(
        df.select(lit(name).alias("rule_set"), "*")
        for name, df in mined_by_rule_set.items()
    )
    known_terms = stored_rules.selectExpr(
        "rule_set", "if(rule_set = 'processor', upper(term), term) AS term"
    )
    derived = materialize(
        with_exists_flag(
            terms.filter(col("support") >= min_support),
            known_terms,
            known_terms.columns,
            "is_known",
        )
    )
    proposals = with_surrogate_ids(
        derived.filter("NOT is_known"),
        known_terms.columns,
        "rule_id",
        stored_rules.select("rule_id"),
    )
    report = counts_by(proposals, "rule_set")
    store.publish(
        "derive_starter_rules", replace={"rule_proposals": proposals}, report=[report]
    )
    return derived.select(*terms.columns, "is_known")
