"""User-defined rule sets, stored in the `rule_entries` table. The lowest rule_id takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybrook.functions.descriptors import Rule
from tallybrook.operators.joins import lookup
from tallybrook.operators.keyed import first_per_key

# A compiled expression evaluates every rule against every string, so larger rule sets use a join instead.
MAX_COMPILED_RULES = 500


def get_rule_set(rules_df: DataFrame, rule_set: str) -> DataFrame:
    """Return all rows (rule_id, term, maps_to, detail) of one rule set."""
    return rules_df.filter(col("rule_set") == rule_set).drop("rule_set")


def dictionary(rules_df: DataFrame, rule_set: str) -> DataFrame:
    """Return a lookup table (term, rule_id, maps_to, detail) with one row per term. It is joined, so it can be any size."""
    return first_per_key(get_rule_set(rules_df, rule_set), "term", "rule_id")


def translate(
    df: DataFrame,
    rules_df: DataFrame,
    rule_set: str,
    input_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the rule set's mapping for `input_column`, or null if there is no exact match."""
    return lookup(
        df,
        dictionary(rules_df, rule_set).selectExpr(
            f"term AS {input_column}", f"maps_to AS {output_column}"
        ),
        input_column,
    )


def collect_compilable_rules(rules_df: DataFrame) -> list[Rule] | None:
    """Collect rules in rule_id order for compiling into an expression, or return None if there are too many."""
    rows = rules_df.orderBy("rule_id").take(MAX_COMPILED_RULES + 1)
    return (
        [Rule(row.term, row.maps_to) for row in rows]
        if len(rows) <= MAX_COMPILED_RULES
        else None
    )
