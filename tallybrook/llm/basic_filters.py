"""Five common corpus filters, each evaluated on every document so that their overlap can be audited."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    split,
    unhex,
)

from tallybrook.operators.joins import lookup
from tallybrook.session import materialize

FILTERS = ("too_short", "repetitive", "shouting", "has_symbol", "is_copy")


class Thresholds(NamedTuple):
    min_words: int = 100
    min_distinct_percent: int = 80
    max_capitals_percent: int = 10
    symbols: str = "[#$%&*|]"


def evaluate_filters(
    documents: DataFrame, group_col: str = "lang", thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each row's `doc_id`, its `group_col` value as `part`, and a failure flag for each of `FILTERS`.

    A text fails if it has too few words, too few distinct words, too many uppercase letters (A-Z) or a disallowed
    symbol, or if it duplicates the text of a smaller id in any group. Words are split on ASCII whitespace and are
    case-sensitive. Texts are read once, in full; only their SHA-256 digests are shuffled.

    Null text is treated as empty. Rows with the same id are not duplicates of each other, and a null id is neither
    a duplicate nor an original. Other columns are ignored, and empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts = documents.select(
        col("doc_id").cast("long"), col(group_col).alias("part"), text.alias("text")
    )
    words = array_remove(split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")
    n_words, n_distinct = (
        size(column).cast("long") for column in ("words", array_distinct("words"))
    )
    n_uppercase = octet_length("text") - octet_length(
        regexp_replace("text", "[A-Z]+", "")
    )
    fail_conditions = (
        n_words < thresholds.min_words,
        100 * n_distinct < thresholds.min_distinct_percent * n_words,
        100 * n_uppercase.cast("long")
        > thresholds.max_capitals_percent * length("text").cast("long"),
        col("text").rlike(thresholds.symbols),
    )
    flagged = materialize(
        texts.withColumn("words", words)
        .withColumns(
            dict(zip(FILTERS, fail_conditions)) | {"content": unhex(sha2("text", 256))}
        )
        .drop("text", "words")
    )
    id_bounds = flagged.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = lookup(flagged, id_bounds.filter("first_id < last_id"), "content")
    return joined.withColumn("is_copy", expr("(first_id < doc_id) IS TRUE")).select(
        "doc_id", "part", *FILTERS
    )
