"""Expressions that apply the user's ordered prefix rules to statement descriptors."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    startswith,
    struct,
    upper,
    when,
)

from tallybrook.functions.text import SPACE, Text, empty_to_null, trim

CASE_INSENSITIVE_START = r"(?iu)\A"
_NEVER_MATCH_PATTERN = "(?!)"
# Lowercasing a dotted capital I leaves a combining dot, but a case-insensitive regex treats the letter as a plain i.
_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"


class Rule(NamedTuple):
    term: str
    maps_to: str | None = None


def build_alternation(patterns: Iterable[str]) -> str:
    """Build a regex group that tries the patterns in order. With no patterns, it never matches."""
    return f"({'|'.join([*patterns, _NEVER_MATCH_PATTERN])})"


def fold_case(text: Text) -> Column:
    """Normalize case so that strings a case-insensitive regex treats as equal also compare equal."""
    return upper(replace(lower(text), lit(_DOT_ABOVE)))


def _prefix_pattern(rule: Rule) -> str:
    """Escape the rule's term as a regex in which each space matches a run of whitespace."""
    return f"{SPACE}+".join(re.escape(word) for word in rule.term.split(" "))


def _build_prefix_regex(rules: Sequence[Rule]) -> str:
    return CASE_INSENSITIVE_START + build_alternation(map(_prefix_pattern, rules))


def strip_prefixes(text: Text, rules: Sequence[Rule]) -> Column:
    """Apply each rule once, in order, removing its term if the remaining text starts with it.

    A sequence of possessive optional groups does this in a single regex match.
    """
    prefix_groups = "".join(f"(?:{_prefix_pattern(rule)})?+" for rule in rules)
    return trim(regexp_replace(trim(text), CASE_INSENSITIVE_START + prefix_groups, ""))


def expand_prefixes(text: Text, rules: Sequence[Rule]) -> Column:
    """Apply each rule once, in order, replacing a matching prefix with its brand; then strip trailing asterisks.

    A later rule may match an earlier rule's output, so the rules are folded over the text. Texts
    with no matching prefix skip the fold, and a rule's regex runs only if its first word matches.
    """
    rule_specs = [
        {
            "word": rule.term.split(" ")[0].lower().replace(_DOT_ABOVE, "").upper(),
            "pattern": CASE_INSENSITIVE_START + _prefix_pattern(rule),
            "brand": re.sub(r"[\\$]", r"\\\g<0>", rule.maps_to or ""),
        }
        for rule in rules
    ]

    def build_state(value: Column) -> Column:
        return struct(value.alias("text"), fold_case(value).alias("upper"))

    def apply_rule(acc: Column, spec: Column) -> Column:
        replaced = regexp_replace(acc["text"], spec["pattern"], spec["brand"])
        return when(
            startswith(acc["upper"], spec["word"]), build_state(replaced)
        ).otherwise(acc)

    trimmed = trim(text)
    specs_col = from_json(
        lit(json.dumps(rule_specs)),
        "array<struct<word:string,pattern:string,brand:string>>",
    )
    rewritten = aggregate(specs_col, build_state(trimmed), apply_rule)["text"]
    expanded = when(
        trimmed.rlike(_build_prefix_regex(rules)), trim(rewritten)
    ).otherwise(trimmed)
    return trim(rtrim(expanded, lit("*")))


def strip_trailing_code(text: Text, fallback: Text) -> Column:
    """Strip a trailing code of one to four uppercase letters, returning `fallback` if the result is empty."""
    return coalesce(
        empty_to_null(trim(regexp_replace(text, rf"{SPACE}+[A-Z]{{1,4}}\z", ""))),
        fallback,
    )


def lookup_name(name: Text, rules: Sequence[Rule]) -> Column:
    """Clean a merchant name for a place lookup by stripping the first matching prefix and any short trailing code."""
    return strip_trailing_code(
        regexp_replace(trim(name), _build_prefix_regex(rules), ""), name
    )
