"""Apply user-defined, ordered rule sets to text columns.

A small rule set compiles to one expression and needs no shuffle. A large one is joined instead, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    size,
    split,
)

from tallybrook.functions.descriptors import (
    Rule,
    build_alternation,
    expand_prefixes,
    lookup_name,
    strip_prefixes,
    strip_trailing_code,
)
from tallybrook.functions.text import extract_or_null, trim
from tallybrook.operators.joins import semi_join, lookup
from tallybrook.operators.prefix_index import PrefixIndex
from tallybrook.sources.rules import get_rule_set, collect_compilable_rules


def _apply_prefix_rules(
    df: DataFrame,
    rule_set: DataFrame,
    text_cols: dict[str, Column],
    only_first: bool = False,
) -> DataFrame:
    """Add each of `text_cols`, trimmed and then rewritten by `rule_set`."""
    trimmed = {name: trim(text) for name, text in text_cols.items()}
    distinct_texts = (
        df.select(explode(array(*trimmed.values())).alias("text")).dropna().distinct()
    )
    rewrites = PrefixIndex(rule_set).rewrite(distinct_texts, only_first)
    result = df.withColumns(trimmed)
    for name in text_cols:
        result = lookup(result, rewrites.toDF(name, "_rewritten"), name)
        result = result.withColumn(name, coalesce("_rewritten", name)).drop(
            "_rewritten"
        )
    return result.select(*df.columns, *text_cols)


def _applied(
    df: DataFrame,
    rule_set: DataFrame,
    apply_rules: Callable[[Column, Sequence[Rule]], Column],
    text_cols: dict[str, Column],
) -> DataFrame:
    if (rule_list := collect_compilable_rules(rule_set)) is not None:
        return df.withColumns(
            {name: apply_rules(text, rule_list) for name, text in text_cols.items()}
        )
    return _apply_prefix_rules(df, rule_set, text_cols).withColumns(
        {name: apply_rules(col(name), []) for name in text_cols}
    )


def with_stripped_prefixes(
    df: DataFrame, rules: DataFrame, **text_cols: Column
) -> DataFrame:
    """Add each of `text_cols` with its payment processor prefixes removed."""
    rule_set = get_rule_set(rules, "strip_prefix").withColumn("maps_to", lit(""))
    return _applied(df, rule_set, strip_prefixes, text_cols)


def with_expanded_prefixes(
    df: DataFrame, rules: DataFrame, **text_cols: Column
) -> DataFrame:
    """Add each of `text_cols` with its prefixes expanded to brand names and trailing asterisks removed."""
    return _applied(
        df, get_rule_set(rules, "expand_prefix"), expand_prefixes, text_cols
    )


def with_lookup_name(merchants: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `lookup_name`, the merchant name cleaned for use in place lookups."""
    rule_set = get_rule_set(rules, "lookup_prefix").withColumn("maps_to", lit(""))
    if (rule_list := collect_compilable_rules(rule_set)) is not None:
        return merchants.withColumn("lookup_name", lookup_name("name", rule_list))
    stripped = _apply_prefix_rules(
        merchants, rule_set, {"lookup_name": col("name")}, only_first=True
    )
    return stripped.withColumn(
        "lookup_name", strip_trailing_code("lookup_name", "name")
    )


def with_department_header(df: DataFrame, rules: DataFrame, words: Column) -> DataFrame:
    """Add `header`, the longest department name that is a suffix of `words`. Each word must be preceded by one space."""
    rule_set = get_rule_set(rules, "department")
    if (rule_list := collect_compilable_rules(rule_set)) is not None:
        # The pattern is anchored at the end, so the leftmost match is the longest.
        return df.withColumn(
            "header",
            extract_or_null(
                words,
                rf" {build_alternation(re.escape(rule.term) for rule in rule_list)}\z",
            ),
        )
    (max_words,) = rule_set.select(F.max(size(split("term", " ")))).first()
    keyed = df.withColumn("_words", words)
    suffix_lengths = expr(
        f"explode(sequence(1, least(size(split(_words, ' ')) - 1, {max_words}))) AS count"
    )
    suffixes = (
        keyed.select("_words")
        .filter("contains(_words, ' ')")
        .distinct()
        .select("*", suffix_lengths)
    )
    matches = semi_join(
        suffixes.selectExpr("*", "substring_index(_words, ' ', -count) AS term"),
        rule_set,
        "term",
    )
    longest_matches = matches.groupBy("_words").agg(
        max_by("term", "count").alias("header")
    )
    return lookup(keyed, longest_matches, "_words").drop("_words")
