"""Apply an arbitrarily long, ordered list of prefix rules by joining texts to the rules on a prefix key.

Each rule is indexed by its `anchor`: the start of its term, case-folded and with whitespace removed. Each text is
joined on its own prefixes, one per distinct anchor length, and the candidate rules are then verified with their
regex. The cost per text therefore does not grow with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, explode, left, lit, regexp_replace, replace

from tallybrook.functions.descriptors import CASE_INSENSITIVE_START, fold_case
from tallybrook.functions.text import SPACE, null_to_empty
from tallybrook.operators.joins import lookup, union_all
from tallybrook.operators.keyed import first_per_key, last_per_key
from tallybrook.session import stage

PREFIX_KEY_LENGTH = 64


def _prefix_key(text_col: str) -> Column:
    return left(
        regexp_replace(fold_case(text_col), f"{SPACE}+", ""), lit(PREFIX_KEY_LENGTH)
    )


def _term_regex(term_col: str) -> Column:
    """Build a regex that matches the term literally, except that each space matches any run of whitespace."""
    escaped = regexp_replace(term_col, r"\p{Punct}", r"\\$0")
    return concat(
        lit(CASE_INSENSITIVE_START), replace(escaped, lit(" "), lit(f"{SPACE}+"))
    )


class PrefixIndex:
    """Index of rules (rule_id, term, maps_to) that replace a leading `term` with `maps_to`, ignoring case."""

    def __init__(self, rules: DataFrame):
        index_cols = {
            "anchor": _prefix_key("term"),
            "pattern": _term_regex("term"),
            "maps_to": null_to_empty("maps_to"),
        }
        self._rules = stage(
            rules.withColumns(index_cols).select("rule_id", *index_cols)
        )
        self._lengths = sorted(
            length
            for (length,) in self._rules.select(F.length("anchor")).distinct().collect()
        )

    def _next_step(self, state_df: DataFrame) -> DataFrame:
        """Apply the first matching rule after `applied` to each `rewritten` text. Unmatched texts are dropped."""
        prefixes = state_df.select("*", _prefix_key("rewritten").alias("start"))
        prefixes = prefixes.withColumn(
            "size", explode(lit(self._lengths).cast("array<int>"))
        )
        probes = prefixes.filter("size <= length(start)").withColumn(
            "anchor", left("start", "size")
        )
        candidates = lookup(probes, self._rules, "anchor", "inner")
        matches = candidates.filter(
            "(applied IS NULL OR rule_id > applied) AND rewritten RLIKE pattern"
        )
        first_matches = first_per_key(
            matches.select("text", "rewritten", "rule_id", "pattern", "maps_to"),
            "text",
            "rule_id",
        )
        rewrite_expr = "maps_to || regexp_replace(rewritten, pattern, '') AS rewritten"
        return first_matches.selectExpr("text", rewrite_expr, "rule_id AS applied")

    def rewrite(self, texts: DataFrame, only_first: bool = False) -> DataFrame:
        """Return (text, rewritten) for the distinct `texts` that match a rule, applying the rules once, in order.

        Later rules see the output of earlier ones, unless `only_first` stops at the first match. Each iteration
        processes only the texts rewritten by the previous one, so the number of iterations is one more than the
        maximum number of rules applied to any text.
        """
        steps = [
            stage(
                self._next_step(
                    texts.selectExpr(
                        "text", "text AS rewritten", "bigint(NULL) AS applied"
                    )
                )
            )
        ]
        while not only_first and not steps[-1].isEmpty():
            steps.append(stage(self._next_step(steps[-1])))
        return last_per_key(union_all(steps), "text", "applied").drop("applied")
