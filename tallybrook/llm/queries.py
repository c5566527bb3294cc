"""Table-level queries that run the corpus operators on a source directory and return counts and digests.

Digests allow comparing two runs, or a run and a reference implementation, without transferring texts or tokens.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    length,
    sha2,
    sort_array,
    struct,
    transform,
)

from tallybrook.llm.basic_filters import FILTERS, evaluate_filters
from tallybrook.llm.byte_bpe import encode_documents
from tallybrook.llm.chat_format import ChatTemplate, format_chat_log
from tallybrook.llm.corpus import select_id_and_text, read_table
from tallybrook.llm.filter_audit import audit_filters
from tallybrook.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tallybrook.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tallybrook.llm.packing import pack_documents, unpack_pieces
from tallybrook.llm.quality_classifier import fit_quality_model, score_quality
from tallybrook.llm.quality_rules import evaluate_quality_rules
from tallybrook.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from tallybrook.llm.suffix_dedup import find_repeats
from tallybrook.llm.token_alignment import (
    TokenizerPair,
    count_links,
    score_links,
    summarize_alignments,
)
from tallybrook.llm.top_k_search import quantize, top_k_search
from tallybrook.llm.url_filter import fit_url_model, classify_urls
from tallybrook.operators.joins import lookup
from tallybrook.session import stage

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts and digest for the base rules, plus the spans for all rules.

    Base rule spans cover the whole match, so an assignment's span starts at the credential name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return scan_secrets(
        select_id_and_text(read_table(spark, source, "documents")), rules
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in base_kinds
        ),
        sha2(
            _format_spans(F.filter("spans", lambda span: span.kind.isin(base_kinds))),
            256,
        ).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    documents = read_table(spark, source, "documents")
    return unpack_pieces(
        pack_documents(documents, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    ).drop("ids")


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    ranks_path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    return encode_documents(
        read_table(spark, source, "documents"), ranks_path, decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a quality classifier trained on weak labels from the same corpus."""
    documents = read_table(spark, source, "documents")
    return score_quality(documents, fit_quality_model(documents))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each embedding whose id is a multiple of 20.

    Embeddings are quantized in steps of 1/64, and a vector is never its own neighbor.
    """
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def classify_page_urls(pages: DataFrame, labeled_urls: DataFrame) -> DataFrame:
    """Classify each page with `URL_RULES`, falling back to a model trained on `labeled_urls`."""
    rules = pages.sparkSession.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    )
    return classify_urls(pages, rules, fit_url_model(labeled_urls))


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and remaining-bytes digest."""
    return find_repeats(
        select_id_and_text(read_table(spark, source, "documents")), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), SimilarityConfig(words=3, percent=85)
    )


def compute_chat_digests(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a chat log, parse it back, and return counts and digests of each conversation's turns and loss text.

    Digests are computed sequentially, so each conversation must fit in one row. Formatting has no such limit.
    """
    formatted = col("formatted")
    turns = transform(
        template.read_turns(formatted),
        lambda turn: format_string("%s\n%s\n", turn.role, turn.text),
    )
    loss_text = template.read_loss_text(formatted, col("loss_spans"))
    conversations = (
        format_chat_log(events, template)
        .groupBy("conv_id")
        .agg(
            sort_array(
                collect_list(
                    struct("part", turns.alias("turns"), loss_text.alias("loss"))
                )
            ).alias("parts"),
            F.sum(length(formatted)).alias("formatted_chars"),
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) AS n_turns",
        "sha2(array_join(flatten(parts.turns), ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, repetition and boilerplate counts, and whether it passes the quality rules."""
    evaluated = evaluate_quality_rules(read_table(spark, source, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    removal_exprs = ("bigint(size(removed_lines)) AS n_removed_lines", "removed_chars")
    return evaluated.selectExpr(
        "doc_id", *count_cols, "base_failed", "kept", *removal_exprs
    )


def aligned_tokens(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the size, digest and corpus-wide support of each document's alignment between two tokenizers."""
    tokenizer_pair = TokenizerPair(
        spark, *(tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    )
    aligned = summarize_alignments(
        read_table(spark, source, "documents"), tokenizer_pair
    )
    summaries = stage(
        aligned.selectExpr(
            "* EXCEPT (groups)", "if(groups = '', '', sha2(groups, 256)) AS digest"
        )
    )
    return score_links(summaries, count_links(summaries)).selectExpr(
        "* EXCEPT (digest)", "digest AS groups_sha256"
    )


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Report, per language, what the basic filters (labeled A to E) remove at each step of every filter ordering."""
    label_aggs = (expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic"))
    labels = (
        read_table(spark, source, "labels")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(*label_aggs)
    )
    labeled = lookup(
        evaluate_filters(read_table(spark, source, "documents"), "lang"),
        labels,
        "doc_id",
    )
    failures = {letter: col(name) for letter, name in zip("ABCDE", FILTERS)}
    return audit_filters(
        labeled,
        failures,
        col("part"),
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Drop lines shared by five or more documents and return each document's line counts and remaining-text digest."""
    documents = select_id_and_text(read_table(spark, source, "documents"))
    deduplicated = apply_bitmaps(documents, stage(build_keep_bitmaps(documents)))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )
