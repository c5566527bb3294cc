"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "document spans redacted ids shard batch start end kept score host path rule verdict n_words n_bytes "
    "features label bucket node rank query_id key line seq kind part a.b"
).split()

_SYLLABLES = "ka lo mi ra tu ve sho ni pé zü ба ге 山 川".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of random words, some containing two- and three-byte UTF-8 characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, empty and very long text, a duplicate row, a duplicate id, and boundary ids."""
    duplicate_row = (5, prose(5, 60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, prose(4, 60_000)),
        duplicate_row,
        duplicate_row,
        (6, prose(6, 40)),
        (6, prose(7, 40)),
        (None, prose(8, 40)),
        (None, None),
        (-(2**63), "x" * 50_000),
        (
            2**63 - 1,
            "nul\x00byte no break é \U0001f600 <|endoftext|> It's İ ΟΔΟΣ \x1c\x85 ",
        ),
    ]


def brute_force_substring_dedup(
    rows, min_length: int, seen: set[bytes] | None = None
) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each row. `seen` accumulates substrings across calls."""
    seen, result = set() if seen is None else seen, []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result
