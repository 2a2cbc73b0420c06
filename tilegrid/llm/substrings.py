"""Deduplication of long substrings across a corpus using longest-previous-factor (LPF) arrays.

A global suffix array would shuffle many times the corpus size. Only suffixes that match over a
full window of ``min_length`` bytes matter, so the array is built in independent shards:

1. Split texts into segments, keyed by an anchor shared by identical windows (see ``anchors``).
   Only hashes are shuffled. Deduplicate on the 64-bit anchor and content hashes, keeping the first.
2. Fetch the bytes of segments that share an anchor with a different segment. If an anchor has too
   many, split them into smaller segments with longer anchors, down to single windows if necessary.
3. Build a suffix array for each shard of complete anchor groups and derive each window's LPF. A
   window whose LPF reaches ``min_length`` duplicates an earlier one.

Each step emits the windows that are *not* duplicates. Dropped segments therefore need no further
tracking, and results are never joined back to a large group of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from tilegrid.llm.anchors import segment_texts, split_segments, max_segment_windows
from tilegrid.llm.arrays import (
    expand_run_lengths,
    lengths_to_offsets,
    run_offsets,
    split_by_size,
    unpack_lists,
)
from tilegrid.llm.cluster import stored
from tilegrid.llm.suffix_arrays import longest_previous_factors, suffix_array
from tilegrid.llm.texts import DOC_TYPE, chunk_batches, select_keyed_texts
from tilegrid.operators.joins import count_rows_per_key, lookup, union_all

MAX_PIECES_PER_ANCHOR = 256
WINDOWS_PER_SHARD = 2**13
PARTS_PER_SPLIT = 8

_RUN_COLUMNS = ["doc", "start", "n_windows"]


def remove_repeats(
    docs: DataFrame, min_length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of ``min_length`` bytes.

    Substrings may overlap but never cross documents. Duplicates are detected in the original input.

    Args:
        keep_first: Keep the first occurrence of each substring, ordered by ``doc_id`` (nulls first,
            ties broken by text hash) and offset. If false, remove all occurrences.

    Returns:
        One row per input row (empty for empty input): ``doc_id``, ``n_bytes``, the maximal removed
        ``spans`` as byte ranges ``(start, end)``, the ``kept`` bytes, and their decoded ``text``,
        with partial characters replaced by U+FFFD. Nothing is removed from null, empty or short
        texts. Rows with the same id and text are duplicates that tie for first occurrence.
    """
    if not 0 < min_length <= 2**12:
        raise ValueError("min_length must be between 1 and 4096")
    texts = select_keyed_texts(docs)
    packed_run = expr("shiftleft(bigint(start), 32) + start + n_windows")
    retained = _find_retained_windows(texts, min_length, keep_first)
    retained = stored(
        retained.groupBy("doc").agg(sort_array(collect_list(packed_run)).alias("fresh"))
    )
    schema = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    return (
        texts.join(retained, "doc", "left")
        .mapInArrow(partial(_remove_repeated_spans, length=min_length), schema)
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _find_retained_windows(
    texts: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return the runs of consecutive windows to retain."""
    segments = _deduplicate_segments(
        segment_texts(texts, length).withColumn("n_copies", lit(1)), "digest"
    )
    can_skip_search = col("n_rows").isNull() & (
        lit(keep_first) | (col("n_copies") == 1)
    )
    is_skewed = col("n_rows") > MAX_PIECES_PER_ANCHOR
    retained = [segments.filter(can_skip_search)]
    segments = stored(_with_segment_bytes(segments.filter("n_rows > 1"), texts, length))
    candidates = []
    max_windows = max_segment_windows(length)
    while max_windows > 1 and not segments.filter(is_skewed).isEmpty():
        candidates.append(segments.filter(~is_skewed))
        max_windows = max(1, max_windows // PARTS_PER_SPLIT)
        segments = _deduplicate_segments(
            split_segments(segments.filter(is_skewed), length, max_windows), "bytes"
        )
        retained.append(segments.filter(can_skip_search))
    search_results = (
        union_all(*candidates, segments.filter("n_rows > 1"))
        .select("anchor", *_RUN_COLUMNS, "n_copies", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(
            partial(_search_shards, length=length, keep_first=keep_first),
            f"doc {DOC_TYPE}, start INT, n_windows INT",
        )
    )
    return union_all(search_results, *[df.select(_RUN_COLUMNS) for df in retained])


def _deduplicate_segments(segments: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate segments by anchor and content, keeping the first occurrence.

    Adds ``n_rows``, the number of distinct segments with that anchor, or null if there is only one.
    """
    first_occurrence = F.min(struct(*_RUN_COLUMNS, "phase")).alias("first")
    deduped = segments.groupBy("anchor", content_col).agg(
        first_occurrence, F.sum("n_copies").alias("n_copies")
    )
    deduped = stored(deduped.select("*", "first.*").drop("first", "digest"))
    anchor_counts = stored(count_rows_per_key(deduped, ["anchor"]).filter("n_rows > 1"))
    return stored(lookup(deduped, anchor_counts, ["anchor"], sizes=anchor_counts))


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Add each segment's ``bytes``, grouping by document so that each text is joined only once."""

    def extract_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            texts = chunk["text"].to_pylist()
            rows, _ = expand_run_lengths(chunk["pieces"].value_lengths().to_numpy())
            segment_batch = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
            starts = segment_batch["start"].to_numpy()
            ends = starts + segment_batch["n_windows"].to_numpy() + length - 1
            ranges = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
            contents = pa.array(
                [texts[row][start:end] for row, start, end in ranges], pa.binary()
            )
            yield segment_batch.append_column("bytes", contents)

    doc_segments = segments.groupBy("doc").agg(
        collect_list(struct("*")).alias("pieces")
    )
    schema = segments.withColumn("bytes", lit(None).cast("binary")).schema
    return (
        texts.dropDuplicates(["doc"])
        .join(doc_segments, "doc")
        .mapInArrow(extract_bytes, schema)
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield runs of retained windows. Segments must be sorted by anchor, then by position."""
    for shard in _iter_shards(batches):
        n_windows = shard["n_windows"].to_numpy()
        text = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
        segment_idx, offset = expand_run_lengths(n_windows)
        starts = lengths_to_offsets(n_windows + length - 1)[segment_idx] + offset
        lpf, sources = longest_previous_factors(*suffix_array(text, starts, length))
        is_duplicate = lpf >= length
        if not keep_first:
            is_duplicate[sources[is_duplicate]] = True
            is_duplicate |= (shard["n_copies"].to_numpy() > 1)[segment_idx]
        run_bounds = run_offsets(2 * segment_idx + is_duplicate)
        is_retained = ~is_duplicate[run_bounds[:-1]]
        run_starts = run_bounds[:-1][is_retained]
        rows = segment_idx[run_starts]
        yield pa.record_batch(
            {
                "doc": shard["doc"].take(rows),
                "start": (shard["start"].to_numpy()[rows] + offset[run_starts]).astype(
                    np.int32
                ),
                "n_windows": np.diff(run_bounds)[is_retained].astype(np.int32),
            }
        )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments into shards of about ``WINDOWS_PER_SHARD`` on anchor boundaries."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        group_sizes = np.diff(
            lengths_to_offsets(batch["n_windows"].to_numpy())[group_offsets]
        )
        spans = split_by_size(group_sizes, WINDOWS_PER_SHARD)
        shards = [
            batch[group_offsets[span.start] : group_offsets[span.stop]]
            for span in spans
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for chunk in chunk_batches(batches):
        texts, removed_spans, deduped_texts = chunk["text"].to_pylist(), [], []
        for text, retained_runs in zip(
            texts, unpack_lists(chunk["fresh"]), strict=True
        ):
            removed_spans.append(
                _removed_spans(len(text), retained_runs.tolist(), length)
            )
            bounds = [
                0,
                *(bound for span in removed_spans[-1] for bound in span),
                len(text),
            ]
            deduped_texts.append(
                b"".join(
                    text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc"].field("doc_id"),
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, spans_type),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _removed_spans(
    n_bytes: int, retained_runs: list[int], length: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by windows outside ``retained_runs``.

    Each run packs its start into the high 32 bits and its end into the low 32 bits.
    """
    spans = []
    gap_start = 0
    n_windows = n_bytes - length + 1
    for gap_end, next_gap_start in [
        *(divmod(run, 2**32) for run in retained_runs),
        (n_windows, n_windows),
    ]:
        if gap_start < gap_end:
            start = spans.pop()[0] if spans and spans[-1][1] >= gap_start else gap_start
            spans.append((start, gap_end + length - 1))
        gap_start = next_gap_start
    return spans
