"""Executor-side document I/O between Arrow record batches and files."""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem

FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 2**23


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), location
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


@contextmanager
def whole_file(root: str, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing, and rename it to ``path`` on success."""
    filesystem, base = open_folder(root)
    folder = posixpath.dirname(f"{base}/{path}")
    temp_path = f"{folder}/.pending-{uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
        yield stream
    filesystem.move(temp_path, f"{base}/{path}")


def is_accessible(root: str) -> bool:
    """Return whether Arrow has a client and credentials for a folder's file system."""
    try:
        filesystem, base = open_folder(root)
        filesystem.get_file_info(base)
    except (pa.ArrowException, OSError):
        return False
    return True


def write_files(
    batches: Iterable[pa.RecordBatch],
    root: str,
    folder: str,
    manifest_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Write ``line`` values to files and yield batches of manifest entries.

    Consecutive rows that match on all other columns go to the same file. Each file is renamed into
    place only when complete, and its path and content are deterministic, so task retries are
    idempotent.
    """
    filesystem, base = open_folder(root)
    temp_path = f"{base}/{folder}/.pending-{uuid4().hex}"
    entries = []
    for file_key, chunks in groupby(_split_by_file(batches), key=itemgetter(0)):
        path = _build_file_path(folder, file_key)
        filesystem.create_dir(posixpath.dirname(f"{base}/{path}"))
        n_lines = n_bytes = 0
        with filesystem.open_output_stream(temp_path) as stream:
            for _, lines in chunks:
                n_lines += len(lines)
                n_bytes += stream.write(_concat_lines(lines))
        filesystem.move(temp_path, f"{base}/{path}")
        entries.append(
            {**file_key, "path": path, "n_lines": n_lines, "n_bytes": n_bytes}
        )
        if len(entries) == FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(entries, manifest_schema)
            entries = []
    yield pa.RecordBatch.from_pylist(entries, manifest_schema)


def read_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Read the file at each row's ``path`` into a new ``lines`` column."""
    filesystem, base = open_folder(root)
    for batch in batches:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_stream(f"{base}/{path}") as stream:
                contents.append(stream.read().removesuffix(b"\n"))
            n_bytes += len(contents[-1])
            if n_bytes >= BYTES_PER_BATCH or end == batch.num_rows:
                lines = pc.split_pattern(pa.array(contents, pa.string()), "\n")
                yield batch[end - len(contents) : end].append_column("lines", lines)
                contents, n_bytes = [], 0


def _build_file_path(folder: str, file_key: dict) -> str:
    segments = [
        name if value is None else f"{name}={quote(str(value), safe='')}"
        for name, value in file_key.items()
        if name != "part"
    ]
    # Shard documents across 256 folders, since file systems limit the entries per folder.
    shard = f"{zlib.crc32(segments[0].encode()) % 256:02x}"
    return posixpath.join(
        folder, shard, *segments, f"part-{file_key['part']:019d}.html"
    )


def _split_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    """Split sorted batches into chunks of consecutive lines with the same file key."""
    for batch in batches:
        keys = batch.drop_columns("line")
        ends = np.unique(
            np.concatenate([pc.run_end_encode(key).run_ends for key in keys.columns])
        )
        starts = np.concatenate([[0], ends[:-1]])
        for file_key, start, end in zip(
            keys.take(starts).to_pylist(), starts, ends, strict=True
        ):
            yield file_key, batch["line"][start:end]


def _concat_lines(lines: pa.Array) -> pa.Buffer:
    """Return the concatenated strings as a zero-copy slice of the array's data buffer."""
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(
        offsets, np.int32 if lines.type == pa.string() else np.int64
    )
    return data[offsets[lines.offset] : offsets[lines.offset + len(lines)]]
