"""Cache of token ids per word. A small share of a corpus's vocabulary makes up most of its text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 << 20

Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Memoizes `encode`, which maps an array of words to token ids and offsets, calling it only on cache misses.

    When the cache exceeds `max_bytes`, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self, encode: Callable[[pa.Array], Encoded], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        while len(self._known) and self._known.nbytes > self._max_bytes:
            self._known = self._known[: len(self._known) // 2]
        positions = pc.index_in(self._known["word"], unique_words)
        id_chunks = self._known["ids"].filter(positions.is_valid()).chunks
        hits = positions.drop_null().to_numpy()
        take_indices = np.full(len(unique_words), -1)
        take_indices[hits] = np.arange(len(hits))
        if len(misses := np.flatnonzero(take_indices < 0)):
            take_indices[misses] = np.arange(len(hits), len(unique_words))
            new_words = unique_words.take(misses)
            ids, offsets = self._encode(new_words)
            id_chunks.append(to_binary_array(ids.astype(TOKEN_DTYPE), offsets))
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": id_chunks[-1]})]
            )
        return (
            pa.chunked_array(id_chunks, pa.binary()).combine_chunks().take(take_indices)
        )

    def encode(self, texts: pa.ListArray) -> Encoded:
        """Return the token ids and offsets of `texts`, each given as a list of words."""
        words = texts.flatten().dictionary_encode()
        ids, offsets = to_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            offsets[lengths_to_offsets(texts.value_lengths().to_numpy())]
            // TOKEN_DTYPE.itemsize,
        )
