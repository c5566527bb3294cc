"""Tests for the rank queue and the byte-level BPE encoder, using tiktoken as the reference."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
    pre_tokenize,
)
from tallybrook.llm.corpus import read_table
from tallybrook.llm.queries import BYTE_RANKS, byte_bpe_round_trip, tokenizer_file
from tallybrook.llm.rank_queue import RankQueue
from tallybrook.llm.word_cache import WordCache
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def library(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(tokenizer_file(BYTE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return library(ranks, SPLIT_PATTERN).encode_ordinary


def test_queue_pops_lowest_rank_across_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64, 300_000]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [1, 3])
    queue.push(np.array([63]), np.array([9]))
    assert [queue.pop()[0] for _ in range(3)] == [63, 4096, 299_999]
    assert not queue


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, words):
    ranks = BYTE_VOCAB | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    ids, offsets = Vocabulary(ranks).encode(pa.array(words))
    expected = [library(ranks, ".+").encode_ordinary(word) for word in words]
    assert [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])] == expected


def test_ids_are_unchanged_when_cache_is_full():
    cache = WordCache(Vocabulary(BYTE_VOCAB).encode, max_bytes=200)
    for seed in range(10):
        words = prose(seed % 4, 50).split()
        ids, offsets = cache.encode(pa.array([words, []]))
        assert bytes(ids.tolist()) == "".join(words).encode()
        assert offsets.tolist() == [0, len(ids), len(ids)]


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, expected_ids):
    rows = [
        *make_edge_case_documents(),
        (7, prose(9, 5000).replace(" ", "").replace(".", "")),
        (8, "a  b \n\n c  d \x1f e\x85 they'll 12345 ٣ ½ " + " " * 3000 + "=" * 3001),
    ]
    ranks_path = tokenizer_file(BYTE_RANKS)
    encoded_df = encode_documents(
        with_clashing_columns(make_corpus(spark, rows)), ranks_path
    )
    actual = decode_documents(
        encoded_df.selectExpr("*", "ids AS encoded"), ranks_path
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.encoded), bytes(row.decoded)) for row in actual
    ) == Counter(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_handles_empty_corpus_and_null_text(spark):
    ranks_path = tokenizer_file(BYTE_RANKS)
    assert (
        decode_documents(
            encode_documents(make_corpus(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )
    assert (
        encode_documents(make_corpus(spark, [(1, None)]), ranks_path).first().ids == []
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, expected_ids):
    ids_df = table(
        spark,
        [(None,), ([*expected_ids("ok"), None, -1, 10**6],)],
        ids=pa.list_(pa.int32()),
    )
    decoded_rows = decode_documents(ids_df, tokenizer_file(BYTE_RANKS)).collect()
    assert [row.decoded.decode() for row in decoded_rows] == ["", "ok���"]


def test_round_trip_of_the_sample_tables(spark, data_dir, expected_ids):
    source = str(data_dir / "sf0.01")
    actual = {
        row.doc_id: row[1:] for row in byte_bpe_round_trip(spark, source).collect()
    }
    for document in read_table(spark, source, "documents").collect():
        ids = expected_ids(document.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), document.text)
        ]
        assert actual[document.doc_id] == (len(ids), *digests)


def test_pre_tokenize_matches_tiktoken_for_every_code_point():
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        encoding = library(BYTE_VOCAB, char_class)
        (matches,) = pre_tokenize(
            pa.array(["".join(chars)]), regex.compile(char_class)
        ).to_pylist()
        assert "".join(matches) == encoding.decode(
            encoding.encode_ordinary("".join(chars))
        )


def test_newly_assigned_unicode_letter_is_encoded_as_a_symbol(spark, expected_ids):
    text = "a\u0558's \U000323b0x"
    assert encode_documents(
        make_corpus(spark, [(1, text)]), tokenizer_file(BYTE_RANKS)
    ).first().ids == expected_ids(text)
