"""Test cut selection against exhaustive search, and packed sequences against direct tokenization."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybrook.llm.corpus import read_table
from tallybrook.llm.packing import (
    PackingConfig,
    find_allowed_cuts,
    find_min_cost_cuts,
    pack_documents,
    compute_shard_bounds,
)
from tallybrook.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_file
from tallybrook.llm.tokenizing import tokenize_documents
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 30)), min_size=1, max_size=30)
)
def test_cuts_minimize_padding_plus_penalties(steps):
    penalties = dict(
        zip(accumulate(step for step, _ in steps), (cost for _, cost in steps))
    )
    min_cost = {0: 0}
    for end in penalties:
        min_cost[end] = min(
            cost + 10 - (end - start) + penalties[end]
            for start, cost in min_cost.items()
            if end - start <= 10
        )
    cuts = find_min_cost_cuts(penalties, penalties.values(), 10)
    assert (cuts[0], cuts[-1]) == (0, max(penalties)) and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - (end - start) + penalties[end] for start, end in pairwise(cuts))
        == min_cost[max(penalties)]
    )


def test_cuts_prefer_document_ends_then_sentence_ends_then_mid_sentence():
    is_sentence_end = np.array([char == "." for char in "ab.cd.$abcdefghi$"])
    positions, penalties = find_allowed_cuts(
        is_sentence_end, np.array([7, 17]), PackingConfig(sentence_stride=4)
    )
    assert dict(zip(positions, penalties)) == {3: 16, 7: 0, 11: 64, 15: 64, 17: 0}


@pytest.mark.parametrize("vocabulary", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order(spark, vocabulary):
    config = PackingConfig(window=100, documents_per_shard=3, run_tokens=5000)
    documents = with_clashing_columns(make_corpus(spark, make_edge_case_documents()))
    unpacked = []
    for sequence in sorted(
        pack_documents(documents, tokenizer_file(vocabulary), config).collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert not any(ids[sequence.n_tokens :])
        for piece in sequence.pieces:
            if piece.start == 0:
                unpacked.append((piece.doc_id, []))
            unpacked[-1][1].extend(ids[piece.offset : piece.offset + piece.length])
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    expected = [
        (doc_id, encode_with_eos(tokenizer, text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert sorted(unpacked, key=str) == sorted(expected, key=str)
    assert [doc_id for doc_id, _ in unpacked] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**63 - 1,
    ]


def test_word_cache_matches_full_text_tokenization_on_unicode_input(spark):
    rng = random.Random(1)
    # Synthetic noise: whitespace, combining marks, and letters that change when normalized or lowercased.
    alphabet = [
        *" \t\n\x1c\x85\xa0\u2028\u0301\u0344\u0323\u0f73\u0958\u212b\u1100\u1161İΣẞeA1.'s😀",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)]
    tokenized_df = tokenize_documents(
        make_corpus(spark, enumerate(texts)), tokenizer_file(PACKING_TOKENIZER)
    ).orderBy("doc_id")
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = [encode_with_eos(tokenizer, text)[:-1] for text in texts]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in tokenized_df.collect()
    ] == expected


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_corpus(spark, []), tokenizer_file(PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_shards_preserve_document_order_regardless_of_partitioning(spark):
    documents = make_corpus(spark, [(i * 10**15, prose(i, 30)) for i in range(400)])
    config = PackingConfig(window=512, documents_per_shard=50)
    first, second = (
        sorted(
            pack_documents(
                documents.repartition(num_partitions),
                tokenizer_file(PACKING_TOKENIZER),
                config,
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    doc_ids = [piece.doc_id for sequence in first for piece in sequence.pieces]
    assert first == second and doc_ids == sorted(doc_ids)
    assert len({sequence.sequence_id >> 32 for sequence in first}) == 8


def test_pieces_cover_all_tokens_with_little_padding_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    tokens_by_doc = {
        row.doc_id: encode_with_eos(tokenizer, row.text)
        for row in read_table(spark, source_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, source_dir).orderBy("sequence_id", "offset").collect()
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    sequence_lengths = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_lengths.append(0)
        for piece in sequence_pieces:
            tokens = tokens_by_doc[piece.doc_id]
            assert (piece.start, piece.offset, piece.doc_tokens) == (
                packed_counts[piece.doc_id],
                sequence_lengths[-1],
                len(tokens),
            )
            assert piece.ids_crc32 == zlib.crc32(
                np.array(tokens[piece.start : piece.start + piece.length], "<u4")
            )
            packed_counts[piece.doc_id] += piece.length
            sequence_lengths[-1] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.98 * 2048


def test_splits_millions_of_documents_into_many_balanced_shards(spark):
    documents = spark.range(0, 4_000_000, 1, 16).selectExpr(
        "id AS doc_id", "'' AS text"
    )
    shard_sizes = np.diff(
        compute_shard_bounds(documents, PackingConfig(documents_per_shard=100))
    )
    assert len(shard_sizes) == 40_000 - 2
    assert shard_sizes.max() < 300


def test_shards_hold_fewer_documents_when_documents_are_long(spark):
    documents = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('x', if(id < 200, 5000, 1)) AS text"
    )
    bounds = compute_shard_bounds(
        documents, PackingConfig(documents_per_shard=1000, bytes_per_shard=50_000)
    )
    assert (
        sum(bound < 200 for bound in bounds) >= 18
        and sum(bound > 200 for bound in bounds) <= 2
    )
