"""Tokenize documents with a `tokenizers` JSON file, producing token ids in the format used for sequence packing."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallybrook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)
from tallybrook.llm.corpus import select_id_and_text
from tallybrook.llm.tasks import map_column, cache_model_per_worker
from tallybrook.llm.word_cache import TOKEN_DTYPE, Encoded, WordCache

# Sentence-ending punctuation.
SENTENCE_ENDS = (
    ".",
    "!",
    "?",
    "...",
    "…",
    '."',
    '!"',
    '?"',
    ".)",
    "。",
    "！",
    "？",
    "।",
)
_WORDS_PER_CALL = 250
_SPACING_PROBE = " One  two.\nThree\t4 5 , it 's\r\n"

# CLIP preprocessing: lowercase, split into runs of letters or punctuation, and map bytes to printable characters.
_CLIP_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PRINTABLE_BYTES = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}
# Words that CLIP preprocessing only lowercases and splits into letters and punctuation (excluding ' and <).
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]*)(?P<marks>[!-&(-/:;=-@\[-`{-~]*)$"


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Encoded:
    """Encode words in space-joined chunks to reduce overhead, then map tokens back to words by their offsets."""
    ids, lengths = [], []
    for chunk_start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words.slice(chunk_start, _WORDS_PER_CALL)
        encoding = tokenizer.encode(
            " ".join(chunk.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_ends = np.cumsum(pc.utf8_length(chunk).to_numpy() + 1) - 1
        ids.append(np.array(encoding.ids, TOKEN_DTYPE))
        lengths.append(
            np.bincount(
                word_ends.searchsorted(token_starts, "right"), minlength=len(chunk)
            )
        )
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _has_clip_preprocessing(definition: dict) -> bool:
    return (
        definition.get("normalizer")
        == {"type": "Sequence", "normalizers": _CLIP_NORMALIZERS}
        and definition.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _CLIP_PRE_TOKENIZERS}
        and all("<" in token["content"] for token in definition.get("added_tokens", ()))
    )


def _merged(tokenizer: Tokenizer, runs: pa.Array) -> pa.Array:
    """Apply the tokenizer's model directly to each run of letters or punctuation and return the ids as bytes."""
    dict_encoded = runs.dictionary_encode()
    tokenize = tokenizer.model.tokenize
    get_id = attrgetter("id")
    ids, offsets = [], [0]
    for run in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
        printable = (
            run
            if run.isascii()
            else run.encode().decode("latin-1").translate(_PRINTABLE_BYTES)
        )
        ids += map(get_id, tokenize(printable))
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, TOKEN_DTYPE), np.array(offsets)).take(
        dict_encoded.indices
    )


def _encode_clip_words(tokenizer: Tokenizer, words: pa.Array) -> Encoded:
    """Like `_encode_words`, but plain words bypass preprocessing, which costs more than the BPE merges."""
    matches = pc.extract_regex(words, _PLAIN_WORD)
    letter_ids, punctuation_ids = (
        _merged(tokenizer, pc.utf8_lower(runs.fill_null("")))
        for runs in matches.flatten()
    )
    ids = pc.binary_join_element_wise(letter_ids, punctuation_ids, b"")
    if matches.null_count:
        fallback_ids = to_binary_array(
            *_encode_words(tokenizer, words.filter(matches.is_null()))
        )
        ids = pc.replace_with_mask(ids, matches.is_null(), fallback_ids)
    data, offsets = to_bytes_and_offsets(ids)
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


def _make_text_encoder(definition: bytes) -> Callable[[pa.Array], Encoded]:
    """Build a text encoder, with per-word caching if the tokenizer has an end-of-word suffix and drops whitespace."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, _ = _encode_texts(tokenizer, pa.array([_SPACING_PROBE]))
    word_ids, _ = _encode_texts(tokenizer, pa.array(_SPACING_PROBE.split()))
    if not (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and np.array_equal(text_ids, word_ids)
    ):
        return partial(_encode_texts, tokenizer)
    encode = (
        _encode_clip_words
        if _has_clip_preprocessing(json.loads(definition))
        else _encode_words
    )
    cache = WordCache(partial(encode, tokenizer))
    return lambda texts: cache.encode(
        pc.ascii_split_whitespace(texts.cast(pa.string()))
    )


def tokenize_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each text without truncation or special tokens, returning `doc_id` and `ids` (binary, little-endian uint32).

    Produces one row per input row; other columns are ignored. Null and empty texts have no ids.
    """
    get_encoder = cache_model_per_worker(
        documents.sparkSession, tokenizer_file, _make_text_encoder
    )
    return map_column(
        select_id_and_text(documents),
        "text",
        lambda texts: [to_binary_array(*get_encoder()(texts))],
        "ids binary",
    )


def sentence_end_ids(tokenizer_file: str) -> list[int]:
    """Return the token ids of the `SENTENCE_ENDS` entries that encode to a single token."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = (
        tokenizer.encode(terminator, add_special_tokens=False).ids
        for terminator in SENTENCE_ENDS
    )
    return sorted({ids[0] for ids in encoded if len(ids) == 1})
