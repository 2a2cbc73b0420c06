"""Score texts by their probability under a probabilistic suffix tree trained on a corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Words and n-grams are identified by 64-bit hashes.

The vocabulary and the tree grow with the corpus, so both stay distributed as DataFrames. N-grams
are counted level by level over all texts, and pruned only by a fixed minimum count and the
divergence test. A text's score is a sum over its n-grams: the most frequent are looked up in a
broadcast table, and the rest in one batched distributed lookup per chunk of texts. The broadcast
threshold does not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from tilegrid.llm.arrays import lengths_to_offsets, run_offsets
from tilegrid.llm.cluster import fetch_in_slices, stored, materialize_with_cleanup
from tilegrid.llm.key_filter import build_bloom_filter, might_contain
from tilegrid.llm.suffix_tree import (
    extend_ngrams,
    build_suffix_tree,
    hash_contexts,
    build_token_stream,
)
from tilegrid.llm.texts import chunk_batches, to_utf8_bytes
from tilegrid.operators.joins import union_all

# Additive smoothing at the root, applied to every word and to the single unknown token.
PSEUDO_COUNT = 0.1
KEYS_PER_TALLY = 2**22
# N-grams are shuffled as arrays, one per hash range.
TOKENS_PER_RANGE = 2**20
MIN_RANGES = 512
# N-grams that end in a frequent word are salted, so they fill at most this fraction of any range.
MAX_WORD_SHARE = 0.25
BROADCAST_KEYS = 2**21
# Non-broadcast keys are looked up in passes, each with about one key per this many scored tokens.
TOKENS_PER_LOOKUP = 4

_BYTES_PER_TOKEN = 6
_RANGES_PER_BATCH = 32
_TERMS = ("n_known", "bonus", "lift")
_SUMS_SCHEMA = ", ".join(f"{term} DOUBLE" for term in _TERMS)
_SCAN_SCHEMA = (
    f"text STRUCT<row BIGINT, doc_id BIGINT, n_tokens BIGINT, {_SUMS_SCHEMA}>, "
    "ask STRUCT<chunk BIGINT, range BIGINT, keys ARRAY<BIGINT>, uses ARRAY<INT>, rows ARRAY<INT>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree and its root vocabulary.

    Attributes:
        vocabulary: The ``key`` and count ``n`` of every distinct training token.
        n_tokens: Number of training tokens.
        mass: Normalising constant: ``n_tokens`` plus all pseudocounts.
        tree: See :func:`build_suffix_tree`.
        depth: Upper bound on the context length in the tree, in words.
    """

    vocabulary: DataFrame
    n_tokens: int
    mass: float
    tree: DataFrame
    depth: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each text's log10 probability under the full tree and under its root alone.

        Returns:
            One row per input row regardless of id (empty for empty input): ``doc_id``,
            ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (root only) and
            ``score`` (full tree). A null or empty text consists of just the end token.
        """
        texts = docs.select(col("doc_id").cast("bigint"), to_utf8_bytes().alias("text"))
        base_score = col("n_tokens") * math.log10(PSEUDO_COUNT / self.mass) + col(
            "bonus"
        )
        return materialize_with_cleanup(
            docs.sparkSession, partial(self._sums, texts)
        ).select(
            "doc_id",
            "n_tokens",
            col("n_known").cast("bigint"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
        )

    def _sums(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``doc_id``, ``n_tokens`` and score terms summed over its n-grams."""
        (n_bytes,) = texts.selectExpr("coalesce(sum(length(text)), 0)").first()
        shift = _range_shift(max(self.n_tokens, n_bytes // _BYTES_PER_TOKEN))
        terms = stored(self._terms())
        (common_terms, rare_terms), bloom_filter = _split_broadcast_terms(
            terms
        ), build_bloom_filter(terms)
        score_partition = partial(
            _score_common,
            common=common_terms,
            listed=bloom_filter,
            depth=self.depth,
            shift=shift,
        )
        texts = texts.withColumn("row", monotonically_increasing_id())
        scanned = stored(texts.mapInArrow(score_partition, _SCAN_SCHEMA))
        common_terms.destroy()
        bloom_filter.destroy()
        common_scores = scanned.select("text.*").where("row IS NOT NULL")
        requests = scanned.select("ask.*").where("chunk IS NOT NULL")
        n_tokens, n_keys = scanned.selectExpr(
            "coalesce(sum(text.n_tokens), 0)", "coalesce(sum(array_size(ask.uses)), 0)"
        ).first()
        n_passes = math.ceil(n_keys / max(KEYS_PER_TALLY, n_tokens / TOKENS_PER_LOOKUP))
        rare_terms = rare_terms.select(
            shiftright("key", shift).alias("range"), "key", *_TERMS
        )
        pass_filters = (pmod("range", n_passes) == i for i in range(n_passes))
        rare_scores = [
            stored(_score_rare(requests.where(in_pass), rare_terms.where(in_pass)))
            for in_pass in pass_filters
        ]
        doc_columns = [F.max(name).alias(name) for name in ("doc_id", "n_tokens")]
        sums = (F.sum(term).alias(term) for term in _TERMS)
        return (
            union_all(common_scores, *rare_scores)
            .groupBy("row")
            .agg(*doc_columns, *sums)
            .drop("row")
        )

    def _terms(self) -> DataFrame:
        """Return per-occurrence terms by ``key``. ``bonus`` is relative to an unknown word."""
        bonus = log10(col("n") / PSEUDO_COUNT + 1)
        words = self.vocabulary.withColumns({"n_known": lit(1.0), "bonus": bonus})
        sums = (expr(f"coalesce(sum({term}), 0) AS {term}") for term in _TERMS)
        return (
            union_all(words, self.tree).groupBy("key").agg(F.max("n").alias("n"), *sums)
        )


def fit_language_model(
    docs: DataFrame,
    max_context: int = 3,
    min_count: int = 8,
    smoothing: float = 50.0,
    min_divergence: float = 2.0,
) -> LanguageModel:
    """Fit a suffix tree on all texts, including duplicates. Document ids are ignored.

    Null texts are treated as empty. With empty input, every token is unknown and has probability 1.

    Args:
        max_context: Maximum context length in words. Each word adds one pass over the texts.
        min_count: Minimum count of an n-gram in the tree, regardless of corpus size.
        smoothing: See :func:`build_suffix_tree`.
        min_divergence: See :func:`build_suffix_tree`.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    texts = docs.select(to_utf8_bytes().alias("text"))
    vocabulary = stored(_count_words(texts))
    n_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    mass = n_tokens + PSEUDO_COUNT * (vocab_size + 1)
    root = vocabulary.withColumn("p", (col("n") + PSEUDO_COUNT) / mass)
    shift = _range_shift(n_tokens)
    n_salts = ceil(col("n") / max(1, MAX_WORD_SHARE * n_tokens / 2 ** (64 - shift)))
    salts = vocabulary.select("key", n_salts.alias("n")).where("n > 1").toArrow()
    filters = []

    def build_tree() -> DataFrame:
        levels = [root.where(col("n") >= min_count)]
        while len(levels) <= max_context and not levels[-1].isEmpty():
            filters.append(build_bloom_filter(levels[-1]))
            levels.append(
                stored(_count_sequences(texts, filters, salts, shift, min_count))
            )
        for bloom_filter in filters:
            bloom_filter.destroy()
        return build_suffix_tree(levels[0], levels[1:], smoothing, min_divergence)

    tree = materialize_with_cleanup(docs.sparkSession, build_tree)
    return LanguageModel(vocabulary, n_tokens, mass, tree, len(filters))


def _range_shift(n_tokens: int) -> int:
    """Return the right shift that maps a hash to its range id."""
    return 64 - (max(MIN_RANGES, n_tokens // TOKENS_PER_RANGE) - 1).bit_length()


def _flatten_list_columns(table: pa.Table, *names: str) -> Iterator[np.ndarray]:
    """Flatten each named list column into a NumPy array."""
    return (pc.list_flatten(table[name]).to_numpy() for name in names)


def _extract_buffered(
    batches: Iterable[pa.RecordBatch],
    extract: Callable[[np.ndarray], tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Yield columns extracted from token streams, about ``KEYS_PER_TALLY`` rows at a time."""
    buffer = []

    def flush() -> list[np.ndarray]:
        columns = [np.concatenate(parts) for parts in zip(*buffer, strict=True)]
        buffer.clear()
        return columns

    for chunk in chunk_batches(batches):
        buffer.append(extract(build_token_stream(chunk["text"].to_pylist())[0]))
        if sum(len(columns[0]) for columns in buffer) >= KEYS_PER_TALLY:
            yield flush()
    if buffer:
        yield flush()


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` of each token ``key``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (words,) in _extract_buffered(batches, lambda tokens: (tokens[1:],)):
            counts = pa.table(list(np.unique(words, return_counts=True)), ["key", "n"])
            yield from counts.to_batches(2**16)

    return (
        texts.mapInArrow(count_partition, "key BIGINT, n BIGINT")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _count_sequences(
    texts: DataFrame,
    filters: list[Broadcast],
    salts: pa.Table,
    shift: int,
    min_count: int,
) -> DataFrame:
    """Count the n-grams of the next level, keeping those that occur at least ``min_count`` times.

    Substrings of such an n-gram are at least as frequent, so they pass the Bloom filters of the
    previous levels. N-grams are grouped by last word, so each adds only its context to the shuffle.

    Args:
        salts: The ``key`` of each word too frequent for one range, and its number of salts ``n``.
    """
    hot_keys = pd.Index(salts["key"].to_numpy())
    n_salts = np.append(salts["n"].to_numpy(), 1)

    def extract_candidates(
        tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ends, keys = np.arange(len(tokens)), tokens
        for length, bloom_filter in enumerate(filters, 1):
            in_filter = might_contain(bloom_filter.value, keys)
            ends, keys, contexts = extend_ngrams(
                tokens, ends[in_filter], keys[in_filter], length
            )
        words = tokens[ends]
        salted_words = words + (keys % n_salts[hot_keys.get_indexer(words)] << shift)
        # Sort keys order by range, word and key. A collision only splits a count, summed later.
        return salted_words ^ (keys & (2**28 - 1)), words, contexts

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sort_keys, words, contexts in _extract_buffered(
            batches, extract_candidates
        ):
            order = np.argsort(sort_keys)
            sort_keys >>= shift
            split_points = run_offsets(sort_keys[order])[
                _RANGES_PER_BATCH:-1:_RANGES_PER_BATCH
            ]
            for indices in np.split(order, split_points):
                yield _build_count_batch(
                    sort_keys[indices], words[indices], contexts[indices]
                )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        words, sizes, contexts, counts = _flatten_list_columns(
            partial_counts, "words", "sizes", "contexts", "counts"
        )
        words = np.repeat(words, sizes)
        keys = hash_contexts(contexts) + words
        order = np.argsort(keys)
        starts = run_offsets(keys[order])[:-1]
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        indices = order[starts[totals >= min_count]]
        totals = totals[totals >= min_count]
        return pa.table(
            {
                "key": keys[indices],
                "context": contexts[indices],
                "word": words[indices],
                "n": totals,
            }
        )

    array_fields = "words ARRAY<BIGINT>, sizes ARRAY<INT>, contexts ARRAY<BIGINT>, counts ARRAY<INT>"
    by_range = texts.mapInArrow(
        count_partition, f"range BIGINT, {array_fields}"
    ).groupBy("range")
    return by_range.applyInArrow(
        merge_counts, "key BIGINT, context BIGINT, word BIGINT, n BIGINT"
    )


def _build_count_batch(
    ranges: np.ndarray, words: np.ndarray, contexts: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted n-grams into one row per range: words, contexts per word, contexts and counts."""
    range_offsets = run_offsets(ranges)
    word_offsets = run_offsets(hash_contexts(ranges) + words)
    key_offsets = run_offsets(hash_contexts(contexts) + words)

    def pack_by_range(
        values: np.ndarray, runs: np.ndarray, sizes: np.ndarray
    ) -> list[pa.ListArray]:
        offsets = np.searchsorted(runs, range_offsets)
        columns = (values[runs[:-1]], np.int32(sizes))
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    return pa.record_batch(
        [
            ranges[range_offsets[:-1]],
            *pack_by_range(
                words, word_offsets, np.diff(np.searchsorted(key_offsets, word_offsets))
            ),
            *pack_by_range(contexts, key_offsets, np.diff(key_offsets)),
        ],
        ["range", "words", "sizes", "contexts", "counts"],
    )


def _split_broadcast_terms(terms: DataFrame) -> tuple[Broadcast, DataFrame]:
    """Split terms into a broadcast of up to ``BROADCAST_KEYS`` most frequent keys, and the rest."""
    bucket = floor(8 * log2("n"))
    histogram = sorted(terms.groupBy(bucket).count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in histogram]), BROADCAST_KEYS, "right"
    )
    is_common = bucket > (histogram[cutoff][0] if cutoff < len(histogram) else -1)
    n_common = sum(size for _, size in histogram[:cutoff])
    end = 0
    keys = np.empty(n_common, np.int64)
    values = np.empty((n_common, len(_TERMS)))
    for slice_keys, *columns in fetch_in_slices(
        terms.where(is_common).select("key", *_TERMS), n_common
    ):
        start, end = end, end + len(slice_keys)
        keys[start:end], values[start:end] = slice_keys, np.column_stack(columns)
    common_terms = terms.sparkSession.sparkContext.broadcast(
        (pd.Index(keys, copy=False), values)
    )
    return common_terms, terms.where(~is_common)


def _score_common(
    batches: Iterable[pa.RecordBatch],
    common: Broadcast,
    listed: Broadcast,
    depth: int,
    shift: int,
) -> Iterator[pa.RecordBatch]:
    """Yield rows with either common n-gram sums (``text``) or rare n-gram lookups (``ask``)."""
    key_index, terms = common.value
    for chunk in chunk_batches(batches):
        tokens, offsets = build_token_stream(chunk["text"].to_pylist())
        ends, keys = _filter_sequences(tokens, listed.value, depth)
        rows = np.repeat(np.arange(len(chunk)), np.diff(offsets))[ends - 1]
        indices = key_index.get_indexer(keys)
        is_common = indices >= 0
        common_rows, values = rows[is_common], terms.take(indices[is_common], axis=0)
        sums = (np.bincount(common_rows, term, len(chunk)) for term in values.T)
        scores = pa.StructArray.from_arrays(
            [
                chunk["row"],
                chunk["doc_id"],
                np.diff(offsets),
                *(total.astype(float) for total in sums),
            ],
            ["row", "doc_id", "n_tokens", *_TERMS],
        )
        requests = _build_lookup_requests(
            chunk["row"][0], rows[~is_common], keys[~is_common], shift
        )
        yield pa.record_batch(
            {"text": scores, "ask": pa.nulls(len(scores), requests.type)}
        )
        yield pa.record_batch(
            {"text": pa.nulls(len(requests), scores.type), "ask": requests}
        )


def _filter_sequences(
    tokens: np.ndarray, listed: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the end positions and keys of the n-grams that pass the Bloom filter ``listed``.

    N-grams have up to ``depth + 1`` tokens. A model that contains an n-gram also contains its
    suffixes, so those must pass the filter too.
    """
    ends = np.arange(len(tokens))
    keys = tokens
    matches = []
    is_active = ends > 0
    for length in range(depth + 1):
        if length:
            ends, keys, _ = extend_ngrams(tokens, ends, keys, length)
        is_candidate = is_active[ends]
        is_active[ends[is_candidate]] = might_contain(listed, keys[is_candidate])
        in_filter = is_active[ends]
        matches.append((ends[in_filter], keys[in_filter]))
    return [np.concatenate(parts) for parts in zip(*matches, strict=True)]


def _build_lookup_requests(
    chunk: pa.Scalar, rows: np.ndarray, keys: np.ndarray, shift: int
) -> pa.StructArray:
    """Build one request per range with a chunk's distinct ``keys``, their counts and ``rows``.

    The counts are stored in ``uses``. A chunk is identified by the id of its first row, and
    ``rows`` are offsets from that id.
    """
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    distinct_keys = keys[order[runs[:-1]]]
    offsets = run_offsets(ranges := distinct_keys >> shift)
    columns = {
        "chunk": pa.repeat(chunk, len(offsets) - 1),
        "range": ranges[offsets[:-1]],
        "keys": pa.ListArray.from_arrays(offsets, distinct_keys),
        "uses": pa.ListArray.from_arrays(offsets, np.diff(runs).astype(np.int32)),
        "rows": pa.ListArray.from_arrays(runs[offsets], rows[order].astype(np.int32)),
    }
    return pa.record_batch(columns).to_struct_array()


def _score_rare(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Look up the requested score terms and sum them per ``row``. Unmatched keys contribute 0.

    Only the keys are shuffled by range, deduplicated per chunk to avoid skew from hot keys. The
    responses preserve key order and are cogrouped by chunk with the rows that requested them.
    """

    def lookup_terms(requests: pa.Table, terms: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(requests["keys"]), terms["key"].combine_chunks()
        )
        offsets = lengths_to_offsets(pc.list_value_length(requests["keys"]).to_numpy())
        term_values = (
            terms[term].take(indices).fill_null(0).combine_chunks() for term in _TERMS
        )
        term_lists = (
            pa.ListArray.from_arrays(offsets, values) for values in term_values
        )
        return pa.table(
            [requests["chunk"], requests["range"], *term_lists],
            ["chunk", "range", *_TERMS],
        )

    def sum_by_row(requests: pa.Table, responses: pa.Table) -> pa.Table:
        counts, rows = _flatten_list_columns(requests.sort_by("range"), "uses", "rows")
        term_values = _flatten_list_columns(responses.sort_by("range"), *_TERMS)
        sums = [np.bincount(rows, np.repeat(values, counts)) for values in term_values]
        row_ids = requests["chunk"][0].as_py() + np.arange(len(sums[0]))
        return pa.table([row_ids, *sums], ["row", *_TERMS])

    array_fields = ", ".join(f"{term} ARRAY<DOUBLE>" for term in _TERMS)
    by_range = (
        requests.drop("uses", "rows").groupBy("range").cogroup(terms.groupBy("range"))
    )
    responses = by_range.applyInArrow(
        lookup_terms, f"chunk BIGINT, range BIGINT, {array_fields}"
    )
    by_chunk = (
        requests.drop("keys").groupBy("chunk").cogroup(responses.groupBy("chunk"))
    )
    return by_chunk.applyInArrow(sum_by_row, f"row BIGINT, {_SUMS_SCHEMA}")
