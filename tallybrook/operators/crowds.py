"""Dense blocks ("crowds"): large groups of names that differ only in a store or order number.

Many pairs within a dense block are similar, so enumerating them is quadratic. Callers of the similarity join
check for dense blocks first and resolve most of each block with cheaper methods. This is an optimization only
and does not change their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lag,
    reverse,
    spark_partition_id,
    struct,
)

from tallybrook.operators.joins import semi_join
from tallybrook.session import parallelism, stage

CROWD_SIZE = 2_000
NUM_NEIGHBOURS = 3


def _explode_affixes(column: str) -> Column:
    affix_hashes = (
        expr(f"xxhash64({side}({column}, int(length({column}) * 2 / 3)))")
        for side in ("left", "right")
    )
    return explode(array(*affix_hashes)).alias("_end")


def _frequent_affixes(names: DataFrame, column: str) -> DataFrame:
    return (
        names.select(_explode_affixes(column))
        .groupBy("_end")
        .count()
        .filter(col("count") > CROWD_SIZE)
    )


def is_crowded(names: DataFrame, column: str) -> bool:
    """Return whether more than CROWD_SIZE names share a prefix or suffix covering two thirds of their length."""
    return not _frequent_affixes(names, column).isEmpty()


def filter_dense_blocks(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """Return the distinct `rows` whose `column` shares its prefix or suffix with a dense block in `names`."""
    frequent_affixes = stage(_frequent_affixes(names, column))
    return (
        semi_join(rows.select("*", _explode_affixes(column)), frequent_affixes, "_end")
        .drop("_end")
        .distinct()
    )


def neighbours(names: DataFrame, column: str) -> DataFrame:
    """Return sorted-neighbourhood pairs of row structs (one, other), sorting names both forwards and reversed.

    A few pairs per name are enough to connect most of a dense block. Pairs across a partition boundary are missed.
    """
    keyed = names.select(
        struct("*").alias("one"),
        explode(array(column, reverse(column))).alias("spelling"),
    )
    partitioned = keyed.repartitionByRange(parallelism(names.sparkSession), "spelling")
    window = Window.partitionBy("range").orderBy("spelling")
    preceding = array(
        *(lag("one", offset).over(window) for offset in range(1, NUM_NEIGHBOURS + 1))
    )
    return (
        partitioned.withColumn("range", spark_partition_id())
        .select("one", preceding.alias("earlier"))
        .select("one", explode(array_compact("earlier")).alias("other"))
    )
