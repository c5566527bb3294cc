"""Compute the links between two tokenizations of the same texts.

The union of both tokenizers' boundaries splits a text into spans, each within exactly one token per tokenizer.
Each span therefore corresponds to a link (a pair of overlapping tokens), and all other outputs derive from the links.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.functions.text import SPACE_CHARACTERS
from tallybrook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from tallybrook.llm.token_spans import SPACE_MARK, SpanTokenizer, tokenize
from tallybrook.llm.word_cache import TOKEN_DTYPE, Encoded, WordCache

SIDES = ("a", "b")
# A link stores both token ids, the overlap size in bytes, and whether each token ends at the end of the overlap.
LINK_DTYPE = np.dtype(
    [
        ("a_id", "<i4"),
        ("b_id", "<i4"),
        ("size", "<u2"),
        ("ends_a", "?"),
        ("ends_b", "?"),
    ]
)
_CACHE_UNITS = LINK_DTYPE.itemsize // TOKEN_DTYPE.itemsize
_MAX_CACHE_BYTES = 128 << 20
_WORDS_PER_CALL = 256
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(char.encode()[-2:])
    for char in SPACE_CHARACTERS + SPACE_MARK
    if char > "\x7f"
]


class Alignment(NamedTuple):
    """The ordered links of a batch of texts, with per-text offsets into them."""

    links: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-link `values` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def ends_group(self) -> np.ndarray:
        return self.links["ends_a"] & self.links["ends_b"]

    def tokens(self, side: str) -> pa.Array:
        """Return, per text, the `id` and `end` byte offset of each token on the given side."""
        is_token_end = self.links[f"ends_{side}"]
        byte_offsets = lengths_to_offsets(self.links["size"])
        ends = byte_offsets[1:] - np.repeat(
            byte_offsets[self.offsets[:-1]], np.diff(self.offsets)
        )
        fields = pa.record_batch(
            {"id": self.links[f"{side}_id"][is_token_end], "end": ends[is_token_end]}
        )
        return to_list_array(
            fields.to_struct_array(), lengths_to_offsets(is_token_end)[self.offsets]
        )

    def positions(self) -> pa.Array:
        """Return, per text, each link's token indices `a` and `b` and its overlap `size`."""
        fields = {}
        for side in SIDES:
            token_indices = lengths_to_offsets(self.links[f"ends_{side}"])
            fields[side] = token_indices[:-1] - np.repeat(
                token_indices[self.offsets[:-1]], np.diff(self.offsets)
            )
        fields["size"] = self.links["size"].astype(np.int64)
        return to_list_array(pa.record_batch(fields).to_struct_array(), self.offsets)

    def groups(self) -> pa.Array:
        """Return, per text, the token ids grouped by shared boundaries and formatted as `a1,a2|b1;a3|b2,b3`."""
        group_offsets = np.append(0, np.flatnonzero(self.ends_group()) + 1)
        side_strings = []
        for side in SIDES:
            is_token_end = self.links[f"ends_{side}"]
            ids = pa.array(self.links[f"{side}_id"][is_token_end]).cast(pa.string())
            side_strings.append(
                pc.binary_join(
                    to_list_array(ids, lengths_to_offsets(is_token_end)[group_offsets]),
                    ",",
                )
            )
        groups = pc.binary_join_element_wise(*side_strings, "|")
        return pc.binary_join(
            to_list_array(groups, group_offsets.searchsorted(self.offsets)), ";"
        )


class Aligner:
    """Aligns texts word by word, calling the tokenizers only on cache misses.

    A word includes its leading spaces and ends at the next space. If either tokenizer can merge across words,
    texts are tokenized whole.
    """

    def __init__(self, a: SpanTokenizer, b: SpanTokenizer):
        self._tokenizers = (a, b)
        self._by_word = a.splits_at_words and b.splits_at_words
        self._cache = WordCache(self._align_words, _MAX_CACHE_BYTES)

    def _is_seam(self, data: np.ndarray, space_positions: np.ndarray) -> np.ndarray:
        """Return whether each space is a safe split point, which requires a definitely non-whitespace character before it."""
        prev_byte = data[space_positions - 1]
        prev_two_bytes = (
            data.take(space_positions - 2, mode="clip").astype(np.uint16) << 8
            | prev_byte
        )
        return (
            (prev_byte > 0x20)
            & ~np.isin(prev_two_bytes, _WIDE_SPACE_ENDINGS, kind="table")
            & self._by_word
        )

    def _align_words(self, words: pa.Array) -> Encoded:
        """Compute the links for each word. A word that either tokenizer fails to round-trip has no links."""
        words = words.cast(pa.binary())
        data, starts = to_bytes_and_offsets(words)
        is_chunk_start = ~self._is_seam(data, starts)
        is_chunk_start[::_WORDS_PER_CALL] = is_chunk_start[-1] = True
        a, b = (
            tokenize(tokenizer, words, pairwise(starts[is_chunk_start]))
            for tokenizer in self._tokenizers
        )
        is_lossless = a.faithful & b.faithful
        is_boundary = np.zeros(len(data) + 1, bool)
        for tokens in (a, b):
            is_boundary[
                tokens.ends[np.repeat(is_lossless, np.diff(tokens.offsets))]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        offsets = boundaries.searchsorted(starts, "right")
        links = np.empty(len(boundaries), LINK_DTYPE)
        links["size"] = boundaries - np.maximum(
            np.append(0, boundaries)[:-1], np.repeat(starts[:-1], np.diff(offsets))
        )
        for side, tokens in zip(SIDES, (a, b)):
            token_indices = np.maximum.accumulate(tokens.ends).searchsorted(boundaries)
            links[f"{side}_id"], links[f"ends_{side}"] = (
                tokens.ids[token_indices],
                tokens.ends[token_indices] == boundaries,
            )
        return links.view(TOKEN_DTYPE), offsets * _CACHE_UNITS

    def align(self, texts: pa.Array) -> Alignment:
        """Align texts that are empty or start with a space. A text that fails to round-trip has no links."""
        data, starts = to_bytes_and_offsets(texts)
        is_word_start = np.append(data == 0x20, False)
        space_positions = np.flatnonzero(is_word_start)
        is_word_start[space_positions] = self._is_seam(data, space_positions)
        is_word_start[starts] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_list_array(
            to_binary_array(data, word_offsets).view(pa.string()),
            word_offsets.searchsorted(starts),
        )
        raw_links, offsets = self._cache.encode(words)
        alignment = Alignment(raw_links.view(LINK_DTYPE), offsets // _CACHE_UNITS)
        is_complete = alignment.totals(alignment.links["size"]) == np.diff(starts)
        link_counts = np.diff(alignment.offsets)
        return (
            alignment
            if is_complete.all()
            else Alignment(
                alignment.links[np.repeat(is_complete, link_counts)],
                lengths_to_offsets(link_counts * is_complete),
            )
        )
