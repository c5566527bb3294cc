"""An inverted trigram index, partitioned by document.

Each row of the index is a segment: a few documents with the postings of all their trigrams. A trigram that
every document holds therefore makes no large group, and neither building nor searching needs a shuffle.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tallybrook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lower_ascii,
    is_run_start,
    sliding_byte_view,
)
from tallybrook.llm.corpus import wrap_documents
from tallybrook.llm.tasks import Batches, map_batches
from tallybrook.llm.trigram_query import Query

# So that a posting is one byte.
SEGMENT_DOCUMENTS = 256


def _build_inverted_index(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    data, offsets = to_bytes_and_offsets(texts)
    # An entry is a trigram followed by the number of its document.
    entries = sliding_byte_view(
        np.append(lower_ascii(data), np.zeros(3, np.uint8)), ">u4"
    ) & np.uint32(0xFFFFFF00)
    entries |= np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
    crossing = np.concatenate([offsets - 1, offsets - 2])
    entries = np.delete(entries, crossing[crossing >= 0])
    entries.sort()
    entries = entries[is_run_start(entries)]
    firsts = np.flatnonzero(is_run_start(entries >> 8))
    postings = to_binary_array(
        entries.astype(np.uint8), np.append(firsts, len(entries))
    )
    return (entries[firsts] >> 8).astype(np.int32), postings


def index_batches(batches: Batches) -> Batches:
    """The rows of the index for batches of boxed documents."""
    for batch in batches:
        for first in range(0, len(batch), SEGMENT_DOCUMENTS):
            documents = pa.concat_arrays(
                [batch["document"].slice(first, SEGMENT_DOCUMENTS)]
            )
            parts = (documents, *_build_inverted_index(documents.field("text")))
            columns = [to_list_array(part, np.array([0, len(part)])) for part in parts]
            yield pa.record_batch(columns, names=["documents", "trigrams", "postings"])


def index_documents(documents: DataFrame) -> DataFrame:
    """Index every row. The result can be saved as Parquet and searched again whenever the rules change.

    Columns: `documents` (the rows, as structs), `trigrams` (ascending) and, for each trigram, its `postings`
    (a byte for each document that holds it).
    """
    rows = wrap_documents(documents)
    schema = (
        StructType()
        .add("documents", ArrayType(rows.schema["document"].dataType))
        .add("trigrams", ArrayType(IntegerType()))
        .add("postings", ArrayType(BinaryType()))
    )
    return map_batches(rows, index_batches, schema)


class IndexSegment:
    """One row of the index, as a task reads it."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.documents = pa.concat_arrays([batch["documents"][row].values])
        self._trigrams = batch["trigrams"][row].values.to_numpy()
        self._postings = batch["postings"][row].values

    def candidates(self, query: Query | int) -> set[int]:
        """The numbers of the documents that satisfy a query."""
        if isinstance(query, int):
            at = int(np.searchsorted(self._trigrams, np.int32(query)))
            return (
                set(self._postings[at].as_py())
                if query in self._trigrams[at : at + 1]
                else set()
            )
        if not query.parts:
            return set(range(len(self.documents)))
        return reduce(
            set.intersection if query.needs_all else set.union,
            map(self.candidates, query.parts),
        )
