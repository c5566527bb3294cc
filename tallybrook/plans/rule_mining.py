"""Mine rule dictionaries from ledger data. Each function returns (term, maps_to, support, transaction_count)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, split

from tallybrook.functions.text import name_key, trim
from tallybrook.operators.joins import with_exists_flag
from tallybrook.plans.descriptors import PREFIX_DELIMITERS


def mine_processor_prefixes(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Extract the first token of each descriptor as a candidate prefix. Support counts the known merchants it precedes.

    Descriptors that match a merchant in full add no support, because the token is then part of the merchant name.
    """
    parts = split(trim("name"), f"[{PREFIX_DELIMITERS}]", 2)
    name_counts = (
        ledger.groupBy("name")
        .count()
        .withColumn("parts", parts)
        .filter("size(parts) = 2 AND parts[0] != ''")
    )
    keys = {"whole": name_key("name"), "rest": name_key(get("parts", 1))}
    candidates = name_counts.withColumns(keys).selectExpr(
        "upper(parts[0]) AS term", "count", *keys
    )
    for key in keys:
        candidates = with_exists_flag(
            candidates,
            merchants.selectExpr(f"normalized_name AS {key}"),
            key,
            f"{key}_is_known",
        )
    return candidates.groupBy("term").agg(
        expr("string(NULL) AS maps_to"),
        expr(
            "count(DISTINCT if(rest_is_known AND NOT whole_is_known, nullif(rest, ''), NULL)) AS support"
        ),
        F.sum("count").alias("transaction_count"),
    )


def mine_category_codes(ledger: DataFrame) -> DataFrame:
    """Map each merchant category code to its most frequent bank category, with that category's count as support."""
    label = expr("nullif(try_element_at(category, -1), '') AS label")
    counts = (
        ledger.filter("category_id != ''")
        .groupBy(col("category_id").alias("term"), label)
        .count()
    )
    return counts.groupBy("term").agg(
        expr("min_by(label, struct(label IS NULL, -count, label)) AS maps_to"),
        expr("max(nvl2(label, count, 0)) AS support"),
        F.sum("count").alias("transaction_count"),
    )
