"""Feature extraction for the quality classifier: signals for the labellers and hashed features for the scorer."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tallybrook.llm.arrays import (
    to_bytes_and_offsets,
    lower_ascii,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    sort_within_segments,
)
from tallybrook.llm.linear_model import SparseFeatures, build_hashed_features
from tallybrook.llm.words import hash_spans, shingles, find_word_spans

# A word's shape is a bitmask of the character classes it contains.
LOWER, UPPER, DIGIT, STOP, EXCLAMATION, SYMBOL, BEYOND_ASCII = (
    1 << bit for bit in range(7)
)
_CHAR_CLASSES = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".?",
    EXCLAMATION: "!",
    SYMBOL: "#*$%&|<>{}^~\\",
    BEYOND_ASCII: "".join(map(chr, range(128, 256))),
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(flag for flag in _CHAR_CLASSES if chr(byte) in _CHAR_CLASSES[flag])
        for byte in range(256)
    ],
    np.uint8,
)
_PHRASE_WORDS = 3

# All columns except the first two are fractions of a text's words.
SIGNALS_SCHEMA = """n_words bigint, n_distinct_words bigint, with_letters double, with_symbols double, in_capitals double,
    exclaimed double, ending_sentences double, commonest_word double, in_repeated_phrases double"""


def _count_frequencies(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the frequency of each hash within its text. Input order is not preserved within a text."""
    run_starts = np.flatnonzero(
        is_run_start(
            sort_within_segments(hashes, offsets), offsets_to_segment_ids(offsets)
        )
    )
    counts = np.diff(run_starts, append=len(hashes))
    return np.repeat(counts, counts)


def _binary_exponent(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


class _WordFeatures:
    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes_and_offsets(texts)
        starts, ends, self.offsets = find_word_spans(data, offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = hash_spans(lower_ascii(data), starts, ends)
        self.shapes = np.bitwise_or.reduceat(_CHAR_CLASS_BY_BYTE[data], starts)
        self.frequencies = _count_frequencies(self.hashes, self.offsets)
        phrases, self.phrase_offsets = shingles(
            self.hashes, self.offsets, _PHRASE_WORDS
        )
        self.phrase_frequencies = _count_frequencies(phrases, self.phrase_offsets)


def _fraction_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(mask)[offsets]) / np.maximum(np.diff(offsets), 1)


def text_signals(texts: pa.Array) -> list[np.ndarray]:
    """Compute the `SIGNALS_SCHEMA` columns for a batch of texts."""
    words = _WordFeatures(texts)
    text_indices = offsets_to_segment_ids(words.offsets)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_indices, words.frequencies)
    shape_masks = (
        words.shapes & (LOWER | UPPER | BEYOND_ASCII) > 0,
        words.shapes & SYMBOL > 0,
        words.shapes & (LOWER | UPPER) == UPPER,
        words.shapes & EXCLAMATION > 0,
        words.shapes & (STOP | EXCLAMATION) > 0,
    )
    return [
        words.counts,
        np.bincount(text_indices, 1 / words.frequencies, len(texts))
        .round()
        .astype(np.int64),
        *(_fraction_per_segment(mask, words.offsets) for mask in shape_masks),
        max_frequencies / np.maximum(words.counts, 1),
        _fraction_per_segment(words.phrase_frequencies > 1, words.phrase_offsets),
    ]


def text_features(texts: pa.Array, dimension: int) -> SparseFeatures:
    """Build hashed features from words, word shapes, within-text word and phrase frequencies, and text length."""
    words = _WordFeatures(texts)
    feature_groups = [
        (words.hashes, words.offsets),
        (words.shapes, words.offsets),
        (_binary_exponent(words.frequencies), words.offsets),
        (_binary_exponent(words.phrase_frequencies), words.phrase_offsets),
        (_binary_exponent(words.counts), np.arange(len(texts) + 1)),
    ]
    return build_hashed_features(feature_groups, dimension)
