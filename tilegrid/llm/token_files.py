"""Token ids packed into fixed-length sequences, in Arrow files that a trainer can memory-map.

Documents are concatenated in id order without padding between them. Each shard is one uncompressed
Arrow IPC file: a stream of record batches indexed by a footer. Each row is one sequence:

- ``input_ids``: a fixed-size list of token ids. Only the last row of a file is zero-padded.
- ``attention_mask``: a fixed-size list of booleans, false for padding.
- ``document_end``: a fixed-size list of booleans, true at the last token of each document.
- ``doc_ids``: the ids of the documents that end in the row.

All batches in a file except the last have the same row count, so a row can be located by division.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilegrid.llm.arrays import lengths_to_offsets, iter_key_runs
from tilegrid.llm.cluster import broadcast_with_code, stored
from tilegrid.llm.shards import SHARD_BYTES, repartition_by_file, sort_into_shards
from tilegrid.llm.texts import chunk_batches, select_keyed_texts
from tilegrid.llm.tokenizing import Encoder
from tilegrid.sources.store import Store
from tilegrid.sources.task_files import open_folder, whole_file

MANIFEST = "token_manifest"
IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    output: str | None = None,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> Store:
    """Tokenize each row's text, append ``end_id``, and write the tokens in ``doc_id`` order.

    Null or empty texts produce only ``end_id``, and invalid UTF-8 is decoded as U+FFFD. Null ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. Empty input produces
    an empty manifest. The output files do not depend on how the input is partitioned.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It is read only on the driver.
        output: Store directory. A rerun supersedes its files. Defaults to scratch space.
        shard_bytes: Target number of text bytes per file.

    Returns:
        The committed store. Its ``token_manifest`` table lists each file's ``path``, ``n_docs``,
        ``n_tokens``, ``n_sequences`` and global token offset (``start``).
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    store = Store(docs.sparkSession, output)
    texts = select_keyed_texts(docs).withColumnRenamed("doc", "key")
    shards = sort_into_shards(
        texts, texts.selectExpr("key", "len(text) + 1 n_bytes"), shard_bytes
    )
    write_partition = partial(
        _write_shards,
        root=store.root,
        folder=store.new_folder("tokens"),
        encoder=broadcast_with_code(docs.sparkSession, encoder),
        length=sequence_length,
    )
    schema = "path STRING, n_docs BIGINT, n_tokens BIGINT, n_sequences BIGINT"
    # An unpartitioned window is safe: there is one row per shard, and the shard count is bounded.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("path"))
    manifest = stored(shards.mapInArrow(write_partition, schema))
    store.replace(
        MANIFEST, manifest.withColumn("start", cumulative_tokens - col("n_tokens"))
    )
    store.commit()
    return store


def read_token_files(store: Store) -> DataFrame:
    """Read a store's token files into a DataFrame with one row per document.

    Returns:
        ``doc_id``, ``start`` (global token offset, excluding padding), ``n_tokens``, and ``ids`` as
        little-endian uint32 values. Both ``n_tokens`` and ``ids`` include the end token.
    """
    manifest = repartition_by_file(store.read(MANIFEST))
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return manifest.mapInArrow(partial(_read_shards, root=store.root), schema)


class Sequences:
    """Random access to the rows of token files on a mounted file system, without Spark.

    ``sequences[index]`` maps column names to Arrow arrays backed by the memory-mapped file.

    Args:
        paths: Token file paths, in order.
    """

    def __init__(self, paths: Sequence[str], max_open_files: int = 256) -> None:
        self._paths = list(paths)
        self._open = lru_cache(max_open_files)(
            lambda path: pa.ipc.open_file(pa.memory_map(path))
        )
        self._offsets = lengths_to_offsets(
            [_count_rows(self._open(path)) for path in self._paths]
        )

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_idx = np.searchsorted(self._offsets, index, "right") - 1
        reader = self._open(self._paths[file_idx])
        batch_idx, row = divmod(
            int(index - self._offsets[file_idx]), reader.get_batch(0).num_rows
        )
        sequence = reader.get_batch(batch_idx).slice(row, 1)
        return {name: sequence[name].flatten() for name in sequence.schema.names}


def _count_rows(reader: pa.RecordBatchFileReader) -> int:
    last_idx = reader.num_record_batches - 1
    return last_idx * reader.get_batch(0).num_rows + reader.get_batch(last_idx).num_rows


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    root: str,
    folder: str,
    encoder: Broadcast,
    length: int,
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "input_ids": pa.list_(pa.from_numpy_dtype(encoder.value.dtype), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "document_end": pa.list_(pa.bool_(), length),
            "doc_ids": pa.list_(pa.int64()),
        }
    )
    for shard, runs in groupby(iter_key_runs(batches, "shard"), itemgetter(0)):
        path = f"{folder}/tokens-{shard:06d}.arrow"
        entry = {"path": path, "n_docs": 0, "n_tokens": 0, "n_sequences": 0}
        with whole_file(root, path) as stream, pa.ipc.new_file(
            stream, schema
        ) as writer:
            for batch in _pack_documents(
                chunk_batches(map(itemgetter(1), runs)), encoder.value, length
            ):
                writer.write_batch(batch)
                entry["n_docs"] += len(batch["doc_ids"].values)
                entry["n_tokens"] += batch["attention_mask"].values.true_count
                entry["n_sequences"] += batch.num_rows
        yield pa.RecordBatch.from_pylist([entry])


def _pack_documents(
    docs: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator:
    """Tokenize documents and pack them into fixed-size sequence batches. The last may be smaller."""
    ids_per_batch = max(1, IDS_PER_BATCH // length) * length
    ids = np.empty(0, encoder.dtype)
    ends = np.empty(0, np.int64)
    doc_ids = []
    for chunk in docs:
        new_ids, lengths = encoder.encode(chunk["text"].to_pylist())
        ends = np.concatenate([ends, len(ids) + np.cumsum(lengths)])
        ids = np.concatenate([ids, new_ids])
        doc_ids += chunk["key"].field("doc_id").to_pylist()
        while len(ids) >= ids_per_batch:
            n_docs = np.searchsorted(ends, ids_per_batch, "right")
            yield _build_sequence_batch(
                ids[:ids_per_batch], ends[:n_docs], doc_ids[:n_docs], length
            )
            ids = ids[ids_per_batch:]
            ends = ends[n_docs:] - ids_per_batch
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, ends, doc_ids, length)


def _build_sequence_batch(
    ids: np.ndarray, ends: np.ndarray, doc_ids: list, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    attention_mask, is_doc_end = np.zeros((2, len(padded)), bool)
    attention_mask[: len(ids)] = is_doc_end[ends - 1] = True
    doc_offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), "right")
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(attention_mask, length),
            "document_end": pa.FixedSizeListArray.from_arrays(is_doc_end, length),
            "doc_ids": pa.ListArray.from_arrays(
                doc_offsets, pa.array(doc_ids, pa.int64())
            ),
        }
    )


def _read_shards(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_folder(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{base_path}/{entry['path']}") as stream:
            reader = pa.ipc.open_file(stream)
            yield from _unpack_documents(
                map(reader.get_batch, range(reader.num_record_batches)), entry["start"]
            )


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble the documents in one file, including those that span batch boundaries."""
    pending_ids = np.empty(0, "<u4")
    for batch in batches:
        ids = np.concatenate(
            [pending_ids, batch["input_ids"].values.to_numpy()], dtype="<u4"
        )
        ends = np.flatnonzero(
            batch["document_end"].values.to_numpy(zero_copy_only=False)
        )
        offsets = np.concatenate([[0], len(pending_ids) + ends + 1])
        encoded_docs = [
            ids[begin:end].tobytes() for begin, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array(encoded_docs, pa.binary()),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]
