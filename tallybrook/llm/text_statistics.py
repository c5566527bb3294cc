"""Spark expressions for word, line and repetition counts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

REPEAT_WINDOW = 5


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order, given sorted (words, start) structs."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return (window.words == get(windows, i - 1).words) | (
            window.words == get(windows, i + 1).words
        )

    return sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no duplicate window hash and skip building and sorting windows."""

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    num_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), num_windows - 1)
    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    windows = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_window(i)).alias("words"), i.alias("start")
        ),
    )
    covered = _evaluate_once(
        _evaluate_once(sort_array(windows), _find_repeated_window_starts),
        _count_covered_words,
    )
    return (
        when(num_windows < 2, 0)
        .when(size(array_distinct(hashes)) == num_windows, 0)
        .otherwise(covered)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    The fields are `n_words`; `word_chars` (code points in words); `n_symbols` (occurrences of any of #*$%&|<>);
    `n_dup_lines` (non-blank lines that duplicate an earlier line); and `n_repeat_words` (words covered by a
    5-gram that occurs at least twice in the text).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": _evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _evaluate_once(regexp_extract_all(text, lit(r"\S+"), 0), compute_counts)
