"""Reports that apply the rules to statement descriptors, to preview rule changes before running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybrook.functions.text import (
    is_redacted,
    name_key,
    raw_name,
    unmasked_base,
    wide_key,
)
from tallybrook.plans import descriptors
from tallybrook.plans.ledger import unlinked
from tallybrook.plans.prefixes import with_expanded_prefixes, with_stripped_prefixes
from tallybrook.sources.rules import translate
from tallybrook.sources.store import read_tables


def descriptor_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's matching keys and whether its name is too heavily masked to use."""
    (ledger,) = read_tables(spark, source, "ledger")
    column_builders = {
        "name_key": name_key,
        "wide_key": wide_key,
        "redacted": is_redacted,
        "base": unmasked_base,
    }
    names = ledger.select("transaction_id", raw_name().alias("raw_name"))
    return names.withColumns(
        {name: builder("raw_name") for name, builder in column_builders.items()}
    )


def clean_descriptors(spark: SparkSession, source: str) -> DataFrame:
    """Return each descriptor in two forms: with processor prefixes stripped, and with them expanded to brand names."""
    ledger, rules = read_tables(spark, source, "ledger", "rule_entries")
    cleaned = with_expanded_prefixes(
        with_stripped_prefixes(ledger, rules, stripped=raw_name()),
        rules,
        expanded=raw_name(),
    )
    return cleaned.select(
        "transaction_id", raw_name().alias("raw_name"), "stripped", "expanded"
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return the business name, method and confidence that mappings and cleaning rules assign to each transaction."""
    resolved = descriptors.with_resolved_name(
        *read_tables(spark, source, "ledger", "rule_entries")
    )
    return resolved.select("transaction_id", "method", "resolved_name", "confidence")


def parse_unresolved_descriptors(spark: SparkSession, source: str) -> DataFrame:
    """Parse each unlinked descriptor into a readable name, processor, store number and confidence."""
    ledger, links, rules = read_tables(
        spark, source, "ledger", "transaction_merchants", "rule_entries"
    )
    return descriptors.parse_descriptors(unlinked(ledger, links), rules)


def categorize_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's mapped and source categories and the description of its merchant category code."""
    ledger, rules = read_tables(spark, source, "ledger", "rule_entries")
    mapped = descriptors.with_mapped_category(ledger, rules)
    enriched = translate(mapped, rules, "mcc", "category_id", "code_description")
    source_category = descriptors.source_category().alias("source_category")
    return enriched.select(
        "transaction_id", "mapped_category", source_category, "code_description"
    )


def locale_hints(spark: SparkSession, source: str) -> DataFrame:
    """Return the city keyword or airport code found in each transaction's names, if any."""
    ledger, rules = read_tables(spark, source, "ledger", "rule_entries")
    mentions = descriptors.find_locale_mentions(
        ledger.select("transaction_id", "name", "merchant_name"), rules
    )
    return mentions.drop("name", "merchant_name")
