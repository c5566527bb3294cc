"""Byte-level BPE encoding and decoding using a rank file, in which each line holds a base64 token and its rank."""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tallybrook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from tallybrook.llm.corpus import select_id_and_text
from tallybrook.llm.rank_queue import merge_pairs
from tallybrook.llm.tasks import map_column, cache_model_per_worker
from tallybrook.llm.word_cache import Encoded, WordCache

# Pre-tokens: English contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16, the version that tiktoken's character classes are based on.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINTS_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", NEWER_CODE_POINTS) + "]"
)


def pre_tokenize(texts: pa.Array, splitter: regex.Pattern) -> pa.ListArray:
    """Split texts into pre-tokens. `NEWER_CODE_POINTS` count as symbols regardless of the installed Unicode version."""
    pre_tokens = []
    for text, has_newer_chars in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _NEWER_CODE_POINTS_PATTERN).to_pylist(),
    ):
        if has_newer_chars:
            masked_text = pc.replace_substring_regex(
                text, _NEWER_CODE_POINTS_PATTERN, "\N{REPLACEMENT CHARACTER}"
            ).as_py()
            matches = [
                text[match.start() : match.end()]
                for match in splitter.finditer(masked_text)
            ]
        else:
            matches = splitter.findall(text, concurrent=False)
        pre_tokens.append(pa.array(matches, pa.string()))
    return to_list_array(
        pa.concat_arrays(pre_tokens),
        lengths_to_offsets([len(tokens) for tokens in pre_tokens]),
    )


def _read_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


class Vocabulary:
    """A ranked BPE vocabulary. Two tokens can merge if their concatenation is also a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = _tokens_by_id(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, 0)]
        ).T.copy()

    def _pair_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], len(self._tokens)
        )

    def encode(self, pre_tokens: pa.Array) -> Encoded:
        """Encode pre-tokens as token ids and offsets. A pre-token found in the vocabulary is never split."""
        data, offsets = to_bytes_and_offsets(pre_tokens)
        vocab_ids = (
            pc.index_in(pre_tokens.cast(pa.binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        lengths = np.where(vocab_ids >= 0, 1, np.diff(offsets))
        tokens = self._byte_ids[data[ranges(offsets[:-1], lengths)]]
        offsets = lengths_to_offsets(lengths)
        tokens[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        return merge_pairs(tokens, offsets, self._pair_ranks, len(self._tokens))


def _make_decoder(
    spark: SparkSession, rank_file: str
) -> Callable[[pa.ListArray], list[pa.Array]]:
    get_vocabulary = cache_model_per_worker(
        spark, rank_file, lambda content: _tokens_by_id(_read_ranks(content))
    )

    def decode(id_lists: pa.ListArray) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = get_vocabulary().take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(get_vocabulary())))
        )
        data, offsets = to_bytes_and_offsets(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        return [
            to_binary_array(
                data,
                offsets[
                    lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
                ],
            )
        ]

    return decode


def encode_documents(
    documents: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each text in full, encoding each match of `pattern` separately and without special tokens.

    Returns `doc_id` and `ids` (array<int>) for every input row, including duplicates and null ids; other columns
    are ignored. Null and empty texts produce no tokens, and empty input produces empty output. No shuffle is needed.
    `decode_again` adds `decoded` as `decode_documents` would, but avoids a second Python worker per task.
    """
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("The split pattern must not have capturing groups.")
    get_cache = cache_model_per_worker(
        documents.sparkSession,
        rank_file,
        lambda content: WordCache(Vocabulary(_read_ranks(content)).encode),
    )
    decode = (
        _make_decoder(documents.sparkSession, rank_file)
        if decode_again
        else lambda id_lists: []
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_cache().encode(pre_tokenize(texts, splitter))
        id_lists = to_list_array(ids.astype(np.int32), offsets)
        return [id_lists, *decode(id_lists)]

    return map_column(
        select_id_and_text(documents),
        "text",
        encode,
        "ids array<int>" + ", decoded binary" * decode_again,
    )


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Replace `ids` with their decoded bytes in `decoded`, preserving all other columns.

    The output is binary because a truncated list can end mid-character. A null list decodes to empty bytes; a null
    or unknown id decodes to the replacement character. An existing `decoded` column is overwritten.
    """
    return map_column(
        encoded.drop("decoded"),
        "ids",
        _make_decoder(encoded.sparkSession, rank_file),
        "decoded binary",
    )
