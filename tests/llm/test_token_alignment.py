"""Tests for cross-tokenizer alignment against whole-text encoding and a brute-force comparison of all token pairs."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallybrook.llm.queries import ALIGNED_TOKENIZERS, aligned_tokens, tokenizer_file
from tallybrook.llm.token_alignment import (
    TokenizerPair,
    align_documents,
    count_links,
    score_links,
    summarize_alignments,
)
from tallybrook.llm.token_links import Aligner
from tallybrook.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from tallybrook.session import stage
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.support import values

SCORE_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Synthetic fragments: whitespace variants, characters with no single token in either vocabulary, and special tokens.
FRAGMENTS = [
    *" " * 8,
    *"\n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{MONGOLIAN VOWEL SEPARATOR}",
    *"\x00\N{ZERO WIDTH NO-BREAK SPACE}\N{REPLACEMENT CHARACTER}'.,7é山ǅ𝔘😀🧾ᚠ",
    *(
        "the",
        "ing",
        "'s",
        "'ll",
        "  ",
        "\n\n",
        "<s>",
        "</s>",
        "<unk>",
        "<|endoftext|>",
        "<0x41>",
        "Ġ",
        "2026",
    ),
]


def files() -> list[str]:
    return [tokenizer_file(name) for name in ALIGNED_TOKENIZERS]


@cache
def libraries() -> tuple[Tokenizer, dict[int, bytes], SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(files()[0])
    byte_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split,
        Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    bytes_by_id = {int(rank): base64.b64decode(token) for token, rank in ranks}
    return byte_tokenizer, bytes_by_id, SentencePieceProcessor(model_file=files()[1])


@cache
def plain_tokens(text: str | None) -> tuple[list[tuple[int, int, int]], ...]:
    """Return the (id, start, end) of each token for both tokenizers, computed only from the decoded bytes."""
    byte_tokenizer, bytes_by_id, sp_model = libraries()

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    if not text:
        return [], []
    a = [
        (token_id, bytes_by_id[token_id])
        for token_id in byte_tokenizer.encode(" " + text, add_special_tokens=False).ids
    ]
    b = [
        (token_id, piece_to_bytes(sp_model.id_to_piece(token_id)))
        for token_id in sp_model.encode(text)
    ]
    if any(
        b"".join(token for _, token in tokens) != f" {text}".encode()
        for tokens in (a, b)
    ):
        return [], []
    all_spans = (
        pairwise(accumulate((len(token) for _, token in tokens), initial=0))
        for tokens in (a, b)
    )
    return tuple(
        [(token_id, *span) for (token_id, _), span in zip(tokens, spans)]
        for tokens, spans in zip((a, b), all_spans)
    )


@cache
def plain_links(text: str | None) -> list[tuple[int, int]]:
    a, b = plain_tokens(text)
    token_index_by_byte = (
        [i for i, (_, start, end) in enumerate(tokens) for _ in range(start, end)]
        for tokens in (a, b)
    )
    return sorted(set(zip(*token_index_by_byte)))


def reference_groups(text: str | None) -> str:
    tokenizations = plain_tokens(text)
    shared_ends = {end for *_, end in tokenizations[0]} & {
        end for *_, end in tokenizations[1]
    }
    id_strings = (
        "".join(
            f"{token_id}{';' if end in shared_ends else ','}"
            for token_id, _, end in tokens
        )
        for tokens in tokenizations
    )
    return ";".join(
        f"{a}|{b}"
        for a, b in zip(*(id_string.split(";")[:-1] for id_string in id_strings))
    )


def get_linked_token_ids(text: str | None) -> list[tuple[int, int]]:
    a, b = plain_tokens(text)
    return [(a[i][0], b[j][0]) for i, j in plain_links(text)]


def reference_scores(rows: list[tuple]) -> Counter:
    counts = Counter(pair for _, text in rows for pair in get_linked_token_ids(text))
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(counts.most_common())
    }
    scores = Counter()
    for doc_id, text in rows:
        pairs, groups = get_linked_token_ids(text), reference_groups(text)
        link_stats = sum(
            counts[pair] == max_count_by_b_id[pair[1]] for pair in pairs
        ), sum(counts[pair] for pair in pairs)
        scores[
            doc_id,
            *map(len, plain_tokens(text)),
            groups.count("|"),
            len(pairs),
            *link_stats,
            groups,
        ] += 1
    return scores


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    ]
    return [*texts, " ", "word ", "a▁b stays", "ends▁ here", "▁", "stays here"]


@pytest.fixture(scope="module")
def pair(spark) -> TokenizerPair:
    return TokenizerPair(spark, *files())


def test_tokens_spans_and_links_match_brute_force(spark, pair):
    texts = make_edge_case_texts(1500)
    for row in align_documents(make_corpus(spark, enumerate(texts)), pair).collect():
        text = texts[row.doc_id]
        a, b = plain_tokens(text)
        assert [row.a, row.b] == [
            [(token_id, end) for token_id, _, end in tokens] for tokens in (a, b)
        ], text
        overlaps = [
            (i, j, min(x[2], y[2]) - max(x[1], y[1]))
            for i, x in enumerate(a)
            for j, y in enumerate(b)
        ]
        assert row.links == [overlap for overlap in overlaps if overlap[2] > 0], text
        assert row.groups == reference_groups(text)


def test_tokens_within_a_multibyte_character_align_by_byte_offset(spark, pair):
    row = align_documents(make_corpus(spark, [(1, "🧾")]), pair).first()
    assert [token.end for token in row.b] == [1, 2, 3, 4, 5]
    assert [token.end for token in row.a] == [3, 4, 5]
    assert [(link.a, link.b) for link in row.links] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 4),
    ]


def test_whole_text_alignment_matches_per_word_alignment():
    a, b = (
        cls(Path(path).read_bytes())
        for cls, path in zip((ByteLevelTokenizer, PieceTokenizer), files())
    )
    texts = pa.array(" " + text for text in make_edge_case_texts(300))
    assert a.splits_at_words and b.splits_at_words
    per_word_alignment = Aligner(a, b).align(texts)
    b.splits_at_words = False
    assert all(map(np.array_equal, Aligner(a, b).align(texts), per_word_alignment))


def test_edge_case_scores_do_not_depend_on_number_of_broadcast_pairs(spark, pair):
    rows = [
        *make_edge_case_documents(),
        *enumerate(make_edge_case_texts(100), 100),
        *[(7, prose(1, 30))] * 60,
    ]
    documents_df = with_clashing_columns(make_corpus(spark, rows)).repartition(2)
    expected = reference_scores(rows)
    summaries_df = with_clashing_columns(
        stage(summarize_alignments(documents_df, pair))
    )
    for num_common_pairs in (0, 50, 1_000_000):
        scored_df = score_links(
            summaries_df, count_links(summaries_df), num_common_pairs
        )
        assert scored_df.columns == [
            *summaries_df.drop("pairs").columns,
            "n_best",
            "count_sum",
        ]
        assert Counter(values(scored_df, *SCORE_COLUMNS, "groups")) == expected


def test_all_links_tied_for_highest_count_are_marked_best(spark, pair):
    texts = make_edge_case_texts(200)
    counts = Counter(ids for text in texts for ids in get_linked_token_ids(text))
    expected = [
        (a, b, n, all(n >= m for other, m in counts.items() if other[1] == b))
        for (a, b), n in counts.items()
    ]
    assert (
        max(Counter(b_id for _, b_id, _, is_best in expected if is_best).values()) > 1
    )
    link_counts_df = count_links(
        summarize_alignments(make_corpus(spark, enumerate(texts)), pair)
    )
    assert values(link_counts_df, "a_id", "b_id", "count", "is_best") == sorted(
        expected
    )


def test_handles_empty_tables_and_texts_without_tokens(spark, pair):
    invalid_utf8_df = spark.sql("SELECT 4L AS doc_id, string(X'61FF') AS text")
    summaries_df = stage(
        summarize_alignments(
            make_corpus(spark, [(1, None), (2, ""), (3, "▁")]).union(invalid_utf8_df),
            pair,
        )
    )
    scored_df = score_links(summaries_df, count_links(summaries_df))
    assert values(scored_df, *SCORE_COLUMNS, "groups") == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3, 4)
    ]
    empty_df = summarize_alignments(make_corpus(spark, []), pair)
    assert score_links(empty_df, count_links(empty_df)).isEmpty()


def test_sample_data_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.001"
    rows = list(
        zip(
            *pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference_scores(rows)
    ]
    assert values(
        aligned_tokens(spark, str(folder)), *SCORE_COLUMNS, "groups_sha256"
    ) == sorted(expected)
