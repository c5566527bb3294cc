"""Detect and redact credentials. A trigram index selects candidates for each rule, and its regex verifies them."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.types import DataType, StructField, StructType

from tallybrook.llm.corpus import wrap_documents, unwrap_documents
from tallybrook.llm.tasks import Batches, map_batches
from tallybrook.llm.trigram_index import IndexSegment, index_batches
from tallybrook.llm.trigram_query import Query, build_trigram_query


class SecretRule(NamedTuple):
    """Regex rule for detecting one kind of secret.

    In each leftmost, non-overlapping match of `pattern`, capture group `group` is a secret if it has at least
    `min_length` characters. The reported span covers that group, or the entire match (for example, a name and
    its value) if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Other credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([A-Za-z0-9._~+/=-]{16,})", 1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES
# PEM header and footer lines. Private keys are the only secrets whose detection depends on surrounding lines.
KEY_MARKER = r"-----(?:BEGIN|END) [A-Z ]{0,20}PRIVATE KEY-----"
MASK = "[REDACTED]"

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
)


def _masked(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_segment(
    segment: IndexSegment, rule_queries: list[tuple[SecretRule, Query]], mask: str
) -> pa.RecordBatch:
    matchers = [
        (rule, re.compile(rule.pattern, re.ASCII), segment.candidates(query))
        for rule, query in rule_queries
    ]
    spans_per_doc, redacted = [], []
    for doc_idx, value in enumerate(segment.documents.field("text")):
        text = value.as_py() or ""
        spans = [
            (rule.kind, *match.span(0 if rule.whole_match else rule.group))
            for rule, pattern, candidates in matchers
            if doc_idx in candidates
            for match in pattern.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]
        spans.sort(key=lambda span: span[1])
        spans_per_doc.append(spans)
        redacted.append(_masked(text, spans, mask) if spans else None)
    columns = [
        segment.documents,
        pa.array(spans_per_doc, _SPANS_TYPE),
        pa.array(redacted, pa.string()),
    ]
    return pa.record_batch(columns, names=["document", "spans", "redacted"])


def _scan_rows(
    df: DataFrame,
    to_index: Callable[[Batches], Batches],
    doc_type: DataType,
    rules: Sequence[SecretRule],
    mask: str,
) -> DataFrame:
    rule_queries = [(rule, build_trigram_query(rule.pattern)) for rule in rules]

    def scan_batches(batches: Batches) -> Batches:
        for batch in to_index(batches):
            for row_idx in range(len(batch)):
                yield _scan_segment(IndexSegment(batch, row_idx), rule_queries, mask)

    schema = StructType(
        [StructField("document", doc_type), *StructType.fromDDL(_FINDINGS_SCHEMA)]
    )
    return map_batches(df, scan_batches, schema).select(
        "document.doc_id", "spans", "redacted", "document"
    )


def scan_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Scan a prebuilt index from `index_documents`, returning the same output as `scan_secrets`."""
    return _scan_rows(
        index, iter, index.schema["documents"].dataType.elementType, rules, mask
    )


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Scan the full text of each document for secrets. Rules with no required trigrams run on every document.

    Each index segment is built and searched on the same worker.

    Returns one row per input row, including duplicates and null ids, with columns: `doc_id`; `spans` (kind, start
    and exclusive end in code points, sorted by start, then rule order); `redacted` (the text with each run of
    overlapping spans replaced by `mask`, or null if there are no spans); and `document` (the input row).
    Null and empty texts have no spans, and empty input produces empty output.
    """
    wrapped = wrap_documents(documents)
    return _scan_rows(
        wrapped, index_batches, wrapped.schema["document"].dataType, rules, mask
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Mask every secret in the text of `documents`, preserving all rows and columns."""
    return unwrap_documents(
        scan_secrets(documents, rules, mask), coalesce("redacted", "document.text")
    )
