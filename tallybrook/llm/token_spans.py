"""Compute token byte spans for byte-level and SentencePiece tokenizers.

Both libraries report spans at character granularity, which gives coarse boundaries. When several tokens share one
character, as byte-level and byte-fallback tokens can, their decoded bytes determine the boundaries within it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from operator import attrgetter, itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallybrook.llm.arrays import to_binary_array, to_bytes_and_offsets

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _byte_alphabet() -> dict[str, bytes]:
    """Map byte-level vocabulary characters to bytes. Printable bytes map to themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)).difference(printable))
    return {
        chr(code): bytes([byte])
        for code, byte in chain(
            zip(printable, printable), enumerate(non_printable, 0x100)
        )
    }


class SpanTokenizer(Protocol):
    # Decoded bytes, indexed by token id.
    vocabulary: pa.Array
    # Whether a text can be split between a word and the following space without changing its tokens.
    splits_at_words: bool

    def coarse_cuts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and library-reported end byte offsets for a text that starts with a space."""


class ByteLevelTokenizer:
    """A byte-level tokenizer in the `tokenizers` JSON format. Special-token strings are treated as plain text."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Disable the post-processor, which may trim whitespace from the offsets.
        tokenizer.post_processor = None
        alphabet = _byte_alphabet()
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        self.vocabulary = pa.array(
            b"".join(alphabet.get(char, char.encode()) for char in token)
            for token in tokens
        )
        self.splits_at_words = tokenizer.normalizer is None and getattr(
            tokenizer.pre_tokenizer, "use_regex", False
        )

    def coarse_cuts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        character_starts = np.flatnonzero(
            ~_is_utf8_continuation(np.frombuffer(text + b" ", np.uint8))
        )
        ends = np.fromiter(
            map(itemgetter(1), encoding.offsets), np.int64, len(encoding)
        )
        return np.array(encoding.ids, np.int64), character_starts[ends]


class PieceTokenizer:
    """A SentencePiece model that prepends a space to each text."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        pieces = [
            model.id_to_piece(token_id) for token_id in range(model.get_piece_size())
        ]
        self.vocabulary = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )
        self.splits_at_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )

    def coarse_cuts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        # The model adds the leading space itself, except when the text is empty.
        if text == b" ":
            return np.array([self._model.piece_to_id(SPACE_MARK)]), np.array([1])
        pieces = self._model.encode(text[1:], return_type="proto").pieces
        ids_and_ends = np.fromiter(
            chain.from_iterable(map(attrgetter("id", "end"), pieces)),
            np.int64,
            2 * len(pieces),
        )
        return ids_and_ends[::2], ids_and_ends[1::2] + 1


class Tokens(NamedTuple):
    """The tokens of a batch of concatenated texts."""

    ids: np.ndarray
    # Exclusive end byte offset of each token, relative to the start of the first text.
    ends: np.ndarray
    # Per-text offsets into the token arrays.
    offsets: np.ndarray
    # Whether each text round-trips, i.e. its tokens decode to exactly the original bytes.
    faithful: np.ndarray


def refine_token_ends(
    coarse_ends: np.ndarray, decoded: np.ndarray, decoded_offsets: np.ndarray
) -> np.ndarray:
    """Compute exact token ends from the library's `coarse_ends` and the `decoded` bytes split at `decoded_offsets`.

    A coarse end is exact unless the next token starts mid-character. In that case, the end is the next exact end
    minus the decoded byte length of the tokens in between.
    """
    exact_indices = np.flatnonzero(
        ~_is_utf8_continuation(np.append(decoded, np.uint8(0))[decoded_offsets[1:]])
    )
    next_exact = exact_indices[exact_indices.searchsorted(np.arange(len(coarse_ends)))]
    return coarse_ends[next_exact] - (
        decoded_offsets[next_exact + 1] - decoded_offsets[1:]
    )


def tokenize(
    tokenizer: SpanTokenizer, texts: pa.Array, byte_ranges: Iterable[tuple[int, int]]
) -> Tokens:
    """Tokenize binary `texts` that each start with a space, making one library call per range in `byte_ranges`."""
    data, starts = to_bytes_and_offsets(texts)
    ids, coarse_ends = [], []
    for start, end in byte_ranges:
        chunk_ids, ends = tokenizer.coarse_cuts(data[start:end].tobytes())
        ids.append(chunk_ids)
        coarse_ends.append(ends + start)
    ids = np.concatenate(ids)
    decoded, decoded_offsets = to_bytes_and_offsets(tokenizer.vocabulary.take(ids))
    ends = refine_token_ends(np.concatenate(coarse_ends), decoded, decoded_offsets)
    offsets = np.maximum.accumulate(ends).searchsorted(starts, "right")
    is_lossless = pc.equal(to_binary_array(decoded, decoded_offsets[offsets]), texts)
    return Tokens(ids, ends, offsets, is_lossless.to_numpy(zero_copy_only=False))
