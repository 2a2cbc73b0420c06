"""Minimizer-based text segmentation that assigns equal windows to segments with the same key.

A *window* is a string of ``length`` bytes. Its *anchor* (minimizer) is the shorter, fixed-length
substring with the smallest hash, leftmost on ties, so equal windows have the same anchor at the
same offset. Adjacent windows usually share an anchor. A *segment* is the text covered by such a run
of windows; the segments of a text overlap, but each window belongs to exactly one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tilegrid.llm.arrays import lengths_to_offsets
from tilegrid.llm.texts import DOC_TYPE, chunk_batches

# Number of windows hashed per pass, sized so that the arrays fit in the CPU cache.
WINDOWS_PER_PASS = 2**15
_POSITION_BITS = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def max_segment_windows(length: int) -> int:
    """Return the maximum number of windows per segment.

    This is a power of two chosen so that the anchor covers at least a third of a window.
    """
    return 2 ** (max(1, 2 * length // 3).bit_length() - 1)


def segment_texts(texts_df: DataFrame, length: int) -> DataFrame:
    """Return segment metadata for each ``doc``, without the segment bytes.

    Returns:
        ``doc``, ``start``, ``n_windows``, the hashes of the ``anchor`` and of the whole segment
        (``digest``), and ``phase``: the number of earlier windows that could contain the anchor.
    """
    schema = f"doc {DOC_TYPE}, start INT, n_windows INT, phase INT, anchor BIGINT, digest BIGINT"
    return texts_df.mapInArrow(
        lambda batches: _segment_batches(batches, length), schema
    )


def split_segments(segments_df: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments with ``bytes`` into parts of at most ``width`` windows, with longer anchors.

    Splits occur at fixed phases, and the new anchor is the substring shared by all windows between
    two split points. Equal windows therefore still share an anchor, while fewer unequal ones do.
    """
    start_expr = f"part * {width}"
    end_expr = f"(part + 1) * {width}"
    overlap_expr = f"substring(bytes, {end_expr} - phase, {length - width + 1})"
    parts_expr = (
        f"sequence(int(phase div {width}), int((phase + n_windows - 1) div {width}))"
    )
    return (
        segments_df.withColumn("part", expr(f"explode({parts_expr})"))
        .withColumn("skipped", expr(f"greatest({start_expr} - phase, 0)"))
        .withColumn(
            "n_windows", expr(f"least(n_windows, {end_expr} - phase) - skipped")
        )
        .withColumns(
            {
                "anchor": expr(f"xxhash64(anchor, part, {overlap_expr})"),
                "bytes": expr(
                    f"substring(bytes, skipped + 1, n_windows + {length - 1})"
                ),
                "start": expr("start + skipped"),
                "phase": expr(f"phase + skipped - {start_expr}"),
            }
        )
        .drop("part", "skipped")
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    width = max_segment_windows(length)
    for chunk in chunk_batches(batches):
        texts = chunk["text"].to_pylist()
        buffer = b"".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        if len(buffer) < length:
            continue
        anchors = _find_anchor_positions(np.frombuffer(buffer, np.uint8), length, width)
        window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = np.unique(np.concatenate([anchor_changes, offsets, window_ends]))
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]
        rows = rows[in_bounds]
        anchors = anchors[starts]
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "n_windows": (ends - starts).astype(np.int32),
                "phase": (starts - anchors + width - 1).astype(np.int32),
                "anchor": _hash_spans(buffer, anchors, anchors + length - width + 1),
                "digest": _hash_spans(buffer, starts, ends + length - 1),
            }
        )


def _find_anchor_positions(text: np.ndarray, length: int, width: int) -> np.ndarray:
    """Find each window's anchor position using a sliding minimum whose span doubles each step."""
    positions = np.empty(len(text) - length + 1, np.int32)
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    for start in range(0, len(positions), WINDOWS_PER_PASS):
        block = text[start : start + WINDOWS_PER_PASS + length - 1]
        minimizers = _rolling_hashes(block, length - width + 1) & ~position_mask
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        for bit in range(width.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(2**bit)], minimizers[2**bit :])
        positions[start : start + len(minimizers)] = (
            minimizers & position_mask
        ) + np.uint64(start)
    return positions


def _rolling_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each position by combining the hashes of shorter substrings."""
    hashes, hashed_length = text.astype(np.uint64), 1
    while hashed_length < size:
        step = min(hashed_length, size - hashed_length)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, hashed_length, 2**64))
            + hashes[step:]
        )
        hashed_length += step
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = [xxhash.xxh3_64_intdigest(text[start:end]) for start, end in spans]
    return np.array(digests, np.uint64).view(np.int64)
