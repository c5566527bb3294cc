"""Pipeline from raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the schema of `documents`, including extra columns with any name. No stage truncates long texts, and every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallybrook.llm.corpus import read_table
from tallybrook.llm.near_dedup import drop_near_duplicates
from tallybrook.llm.packing import pack_documents, unpack_pieces
from tallybrook.llm.quality_rules import QualityThresholds, apply_quality_rules
from tallybrook.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tallybrook.llm.secret_scan import DEFAULT_RULES, KEY_MARKER, redact_secrets
from tallybrook.llm.suffix_dedup import remove_repeats
from tallybrook.session import new_checkpoint_path
from tallybrook.sources.files import HadoopFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, then drop documents that are short, repetitive or lost too much text.

    Private key marker lines are preserved so that the secret scan can still detect the key. Null and empty texts are
    dropped, and duplicate rows are kept or dropped together.
    """
    return apply_quality_rules(docs, limits=QualityThresholds(spared_lines=KEY_MARKER))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, using five-word shingles and a similarity threshold of 0.8.

    Each cluster keeps the document with the smallest id. Null and empty texts never count as duplicates.
    """
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings, keeping the first occurrence by id and position. Null text stays null.

    A credential that overlaps a removed span is removed entirely, since the secret scan would miss a partial one.
    """
    return remove_repeats(docs, units=[rule.pattern for rule in DEFAULT_RULES])


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its position and token ids.

    A null or empty text yields only the end token. Duplicate rows are each packed, and ties on id are ordered by
    their tokens.
    """
    return unpack_pieces(pack_documents(docs, tokenizer_file(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet under `output`.

    Rerunning with the same `output` resumes after the last completed stage. It defaults to a new checkpoint directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = HadoopFolder(spark, output or new_checkpoint_path(spark))
    for stage_name, stage_fn in STAGES:
        success_marker = f"{stage_name}.finished"
        if not output_dir.exists(success_marker):
            attempt_dir = f"{stage_name}-{uuid.uuid4().hex[:8]}"
            stage_fn(spark, docs, sf_dir).write.parquet(output_dir.path(attempt_dir))
            output_dir.create_text(success_marker, attempt_dir)
        docs = spark.read.parquet(output_dir.path(output_dir.read_text(success_marker)))
    return docs
