"""Text utilities shared by the operators: UTF-8 encoding, size-bounded chunking and word splitting."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from tilegrid.llm.arrays import split_by_size, to_list

CHUNK_BYTES = 2**21
DOC_TYPE = "STRUCT<doc_id: BIGINT, text_key: BIGINT>"

_WHITE_SPACE = re.compile(rb"\s")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def doc_key() -> Column:
    """Build a non-null document key whose text hash disambiguates repeated ids.

    Null ids sort first.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(to_utf8_bytes()).alias("text_key"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and ``text`` bytes of each row."""
    return docs.select(doc_key().alias("doc"), to_utf8_bytes().alias("text"))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` in ``column``, or one oversized value."""
    for batch in batches:
        for span in _chunk_spans(batch[column]):
            yield batch[span]


def apply_text_udf(func: Callable[[list[bytes]], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""

    @arrow_udf(result_type)
    def map_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[span].to_pylist()) for span in _chunk_spans(texts)]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the UDF into downstream filters.
    return map_texts.asNondeterministic()(to_utf8_bytes())


def split_text_blocks(text: bytes) -> Iterator[bytes]:
    """Split a text on whitespace into blocks of about ``CHUNK_BYTES`` to bound word list size."""
    start = 0
    while space := _WHITE_SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def word_hashes(text: bytes) -> np.ndarray:
    """Split a text on ASCII whitespace and return a 64-bit hash of each word."""
    words = chain.from_iterable(map(bytes.split, split_text_blocks(text)))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


class WordCache:
    """Memoizes an expensive per-word function. The cache is reset once it exceeds its capacity.

    Entries are stored in Arrow arrays, which use a fifth of the memory of a dict. Each call scans
    the entire cache, so callers should look up a whole chunk's words at once.

    Args:
        compute: Function that returns the values for a list of distinct words.
    """

    def __init__(
        self, compute: Callable[[list], pa.Array], capacity: int = 2**20
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the values for ``words``, which must be distinct, computing any cache misses."""
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._values = words, self._compute(to_list(words))
            return self._values
        query_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[query_idx[hits]] = hits
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._values = pa.concat_arrays([self._values, self._compute(to_list(misses))])
        self._words = pa.concat_arrays([self._words, misses])
        return self._values.take(cache_idx)


def _chunk_spans(texts: pa.Array) -> Iterator[slice]:
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)
