"""Tests for trigram queries, the trigram index and secret scanning. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.corpus import read_table
from tallybrook.llm.queries import secret_findings
from tallybrook.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_index,
    scan_secrets,
)
from tallybrook.llm.trigram_index import IndexSegment, index_documents
from tallybrook.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP42" * 2


def matches_query(query, text: str) -> bool:
    if isinstance(query, int):
        return query.to_bytes(3, "big") in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def collect_spans(spark, *texts: str) -> list[list[tuple]]:
    findings = (
        scan_secrets(make_corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [[tuple(span) for span in row.spans] for row in findings]


patterns = st.recursive(
    st.sampled_from(
        [
            "a",
            "Ab",
            "abc",
            "bca",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            r"\w",
            ".",
            r"\b",
            "(?=a)",
        ]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?i:{})".format, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{3,}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    patterns,
    st.lists(
        st.lists(st.sampled_from(["a", "Ab", "abc", "bca", "é", " "]), max_size=5),
        min_size=10,
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, text)
        for text in map("".join, texts)
        if re.search(pattern, text, re.ASCII)
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        build_trigram_query("secret|x")
        == build_trigram_query("(?:secret)*")
        == MATCH_ALL
    )


def test_postings_are_intersected_within_documents(spark):
    texts = [
        "an API_KEY",
        "apikey",
        "api",
        "key",
        "ap",
        None,
        "ikey",
        "key pik ike api",
    ]
    (batch,) = (
        index_documents(make_corpus(spark, enumerate(texts)).coalesce(1))
        .toArrow()
        .to_batches()
    )
    assert IndexSegment(batch, 0).candidates(build_trigram_query("api_?key")) == {
        0,
        1,
        7,
    }


def test_spans_use_code_point_offsets_and_follow_rule_order(spark):
    assert collect_spans(
        spark,
        f'é😀 Token = "{FAKE_HEX_SECRET}"',
        f"x{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:23]}",
    ) == [
        [("assign", 12, 44), ("hex", 12, 44)],
        [("access", 1, 21)],
    ]


def test_short_match_consumes_input_and_case_folding_is_ascii_only(spark):
    assert collect_spans(
        spark, "token=token:abcdefg", "toKen=abcdefg", "passwd:12345"
    ) == [[], [], []]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", "ghp_" + "Z9" * 18),
        ("web_token", "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9),
        (
            "private_key",
            "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
        ),
    ],
)
def test_detects_other_secret_formats(spark, kind, secret):
    assert collect_spans(spark, f"see {secret} here") == [[(kind, 4, 4 + len(secret))]]


def test_saved_index_supports_new_rules(spark, tmp_path):
    texts = [prose(i, 20) + " PIN-1234" * (i % 100 == 7) for i in range(600)]
    index_documents(make_corpus(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "index")
    )
    findings_df = scan_index(
        spark.read.parquet(str(tmp_path / "index")),
        [SecretRule("pin", r"PIN-(\d+)", 1)],
    )
    assert findings_df.count() == 600
    assert sorted(
        row.doc_id for row in findings_df.filter("size(spans) = 1").collect()
    ) == list(range(7, 600, 100))


def test_redaction_preserves_edge_case_rows_and_clashing_columns(spark):
    long_text = prose(1, 50_000)
    documents = with_clashing_columns(
        make_corpus(
            spark,
            [
                *make_edge_case_documents(),
                (9, f"{long_text} token={FAKE_HEX_SECRET} {FAKE_ACCESS_KEY}."),
            ],
        )
    )
    redacted_df = redact_secrets(documents)
    assert redacted_df.columns == documents.columns
    expected = [
        *make_edge_case_documents(),
        (9, f"{long_text} token=[REDACTED] [REDACTED]."),
    ]
    assert Counter(
        (row.doc_id, row.text) for row in redacted_df.filter("spans = 'mine'").collect()
    ) == Counter(expected)
    assert redact_secrets(documents.limit(0)).collect() == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    documents = make_corpus(
        spark,
        [
            (
                1,
                f'é😀 Token = "{FAKE_HEX_SECRET}" passwd:12345 {FAKE_HEX_SECRET}api_key=abcdef',
            )
        ],
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:3:44,hex:12:44,hex:59:92,assign:91:105"
    (row,) = secret_findings(spark, str(tmp_path)).collect()
    assert tuple(row) == (
        1,
        2,
        0,
        2,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )


def test_findings_match_reference_regex_scan_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    reference_rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings_by_doc = {
        row.doc_id: row for row in secret_findings(spark, source_dir).collect()
    }
    assert any(row.n_assign for row in findings_by_doc.values())
    for document in read_table(spark, source_dir, "documents").collect():
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                reference_rules
            )
            for match in re.finditer(pattern, document.text)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        assert findings_by_doc[document.doc_id][1:5] == (*counts, digest)
