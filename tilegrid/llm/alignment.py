"""Batched Smith-Waterman local alignment of word sequence pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tilegrid.llm.arrays import expand_run_lengths

MATCH = 2
MISMATCH = -1
GAP = -1

_CELLS_PER_BATCH = 2**16
# Each matrix cell is packed as score * _SCORE_SCALE + the alignment's start position.
_SCORE_SCALE = 2**32


def align(passages: Sequence[np.ndarray], items: Sequence[np.ndarray]) -> np.ndarray:
    """Find the best local alignment between each passage and its corresponding item.

    Returns:
        One row per pair: the score, and the start and end of the alignment in the passage.
    """
    results = np.zeros((len(items), 3), np.int64)
    length_buckets = {}
    for index, pair in enumerate(zip(passages, items, strict=True)):
        length_buckets.setdefault(
            tuple(len(words).bit_length() for words in pair), []
        ).append(index)
    for (passage_bits, _), pair_indices in length_buckets.items():
        batch_size = max(1, _CELLS_PER_BATCH >> passage_bits)
        for start in range(0, len(pair_indices), batch_size):
            batch = pair_indices[start : start + batch_size]
            results[batch] = _align_batch(
                [passages[i] for i in batch], [items[i] for i in batch]
            )
    return results


def _align_batch(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Align similarly sized pairs together, computing one scoring matrix row per item word."""
    (padded_passages, passage_mask), (padded_items, item_mask) = _pad_sequences(
        passages
    ), _pad_sequences(items)
    positions = np.arange(padded_passages.shape[1] + 1)
    gap_penalties = GAP * _SCORE_SCALE * positions
    row = np.tile(positions, (len(padded_passages), 1))
    best = row.copy()
    for words, is_word in zip(padded_items.T, item_mask.T, strict=True):
        is_match = (padded_passages == words[:, None]) & passage_mask & is_word[:, None]
        diagonal = row[:, :-1] + np.where(
            is_match, MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(row + GAP * _SCORE_SCALE, positions)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # The gap penalty is linear, so horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_SCALE).argmax(axis=1)
    return np.column_stack(
        [*np.divmod(best[np.arange(len(best)), ends], _SCORE_SCALE), ends]
    )


def _pad_sequences(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(words) for words in sequences])
    matrix = np.zeros((len(sequences), lengths.max()), np.int64)
    matrix[expand_run_lengths(lengths)] = np.concatenate(sequences)
    return matrix, np.arange(lengths.max()) < lengths[:, None]
