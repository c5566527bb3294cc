"""Bloom filters as column expressions, for pre-filtering rows or arrays before a shuffle join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallybrook.session import stage

# Each key sets three bits of one 64-bit word. Size is capped at 1 MiB; more keys only raise the false positive rate.
KEYS_PER_WORD = 2
MAX_WORDS = 1 << 17
# Filters stored in a table, rather than inlined in the query plan, may use up to 16 MiB.
KEYS_PER_STORED_WORD = 4
MAX_STORED_WORDS = 1 << 21


def _bit_positions(value: Column) -> list[Column]:
    return [
        shiftright(xxhash64(value), shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]


def build_bloom_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """Build a membership predicate for the single-column DataFrame `keys`.

    For values of the same type, it has no false negatives and few false positives.
    """
    key = col(keys.columns[0])
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)

    def word_index(value: Column) -> Column:
        return pmod(F.hash(value), lit(num_words))

    bits = keys.select(
        word_index(key).alias("word"), explode(array(*_bit_positions(key))).alias("bit")
    )
    nonzero_words = dict(
        bits.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit))")).collect()
    )
    words = from_json(
        lit(str([nonzero_words.get(index, 0) for index in range(num_words)])),
        "array<bigint>",
    )

    def might_contain(value: Column) -> Column:
        first, second, third = (
            bit_get(get(words, word_index(value)), bit) == 1
            for bit in _bit_positions(value)
        )
        return first & second & third

    return might_contain


def might_contain_key(other: DataFrame, key: str) -> Column:
    """Return a predicate that is true if the row's `key`, even a null one, is in `other`, and usually false if not.

    Use it to filter wide rows at the scan, so that a subsequent exact join shuffles only potential matches.
    The key must have the same type on both sides. `other` is read once, eagerly.
    """
    hashes = stage(other.select(xxhash64(key).alias("hash")))
    num_words = min(hashes.count() // KEYS_PER_STORED_WORD + 1, MAX_STORED_WORDS)

    def word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
        one = lit(1).cast("bigint")
        first, second, third = (
            call_function("shiftleft", one, bit) for bit in _bit_positions(key_hash)
        )
        return pmod(key_hash, lit(num_words)).cast("int"), first.bitwiseOR(
            second
        ).bitwiseOR(third)

    index, mask = word_index_and_mask(col("hash"))
    nonzero_words = (
        hashes.groupBy(index.alias("number")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["number"].to_numpy()] = nonzero_words["bits"].to_numpy()
    filter_df = stage(other.sparkSession.createDataFrame(pa.table({"words": [words]})))
    index, mask = word_index_and_mask(xxhash64(key))
    return get(filter_df.scalar(), index).bitwiseAND(mask) == mask
