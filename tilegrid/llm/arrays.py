"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of some consecutive runs: its run, and its place within the run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into spans whose sizes sum to at most ``limit``, or that hold one element."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches wherever an integer column changes, and give each part with its key."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            yield int(keys[start]), batch[start:end]


def to_list(strings: pa.Array) -> list:
    """The same as ``to_pylist``, at a tenth of its cost for short strings."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def unpack_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Views of the numbers in each list of a column. A null list is empty."""
    values = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def pack_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """A column with one list for each of at least one array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def pack_rows(matrix: np.ndarray) -> pa.ListArray:
    """A column with one list for each row of a matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def unpack_rows(lists: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The matrix whose rows are the equally long lists of a column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
