"""A deterministic, sharded WARC (web archive) writer and a reader for its output.

Pages are range-partitioned and sorted by id into shards, and each shard rolls over to a new file at
a compressed size limit. File names, headers and digests are derived from the rows, so the output is
byte-identical regardless of input partitioning and task retries are idempotent. A file gets its
final name once it is complete, and the archive becomes visible once its manifest is committed to
the store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tilegrid.llm.cluster import stored
from tilegrid.llm.shards import SHARD_BYTES, repartition_by_file, sort_into_shards
from tilegrid.llm.texts import CHUNK_BYTES, chunk_batches, to_utf8_bytes
from tilegrid.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tilegrid.operators.joins import lookup, union_all
from tilegrid.sources.store import Store
from tilegrid.sources.task_files import open_folder, whole_file

MANIFEST = "warc_manifest"

# Approximate header size per record, so that empty pages also count toward the shard size.
_HEADER_BYTES = 512
_MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output: str | None = None,
    date: datetime = datetime.fromtimestamp(0, timezone.utc),
    min_revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = 2**30,
) -> Store:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``.

    Payloads are deduplicated: among pages with the same payload, the one with the largest id is
    written as a response and the others as revisits of it. Ties on id are broken by a hash of the
    url, and duplicate rows become revisits of the first copy. Null html is treated as empty, a null
    or empty url becomes ``about:blank``, and null ids sort first. Spaces, control characters and
    non-ASCII bytes in urls are percent-encoded. Extra columns are ignored. Empty input produces an
    empty manifest.

    Args:
        output: Store directory, defaulting to scratch space. A rerun replaces its archive.
        date: Capture time of all records.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller ones are stored in full.
        shard_bytes: Target uncompressed bytes written per task.
        file_bytes: Maximum compressed record bytes per file. A single-record file may exceed it.

    Returns:
        The committed store. Its ``warc_manifest`` table lists the files.
    """
    store = Store(pages.sparkSession, output)
    url = to_utf8_bytes("url").alias("url")
    payload = to_utf8_bytes("html").alias("payload")
    page_id = col("page_id").cast("bigint").alias("page_id")
    key = struct(page_id, xxhash64(url, payload).alias("content_key")).alias("key")
    keyed_pages = pages.select(key, url, payload)
    index = stored(
        keyed_pages.selectExpr(
            "key", "url", "sha2(payload, 256) digest", "len(payload) size"
        )
    )
    sizes = index.select("key", (col("size") + _HEADER_BYTES).alias("n_bytes"))
    # Sort each revisit marker just before its page. A join would shuffle the payloads a second time.
    revisit_markers = _find_revisits(index.where(col("size") >= min_revisit_bytes))
    shards = sort_into_shards(
        union_all(keyed_pages, revisit_markers), sizes, shard_bytes, isnull("original")
    )
    write_partition = partial(
        _write_files,
        root=store.root,
        folder=store.new_folder("warc"),
        date=date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        min_revisit_bytes=min_revisit_bytes,
        file_bytes=file_bytes,
    )
    store.replace(
        MANIFEST,
        shards.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)),
    )
    store.commit()
    return store


def read_warc(store: Store) -> DataFrame:
    """Read a store's archived page records, validating them against their digests and the manifest.

    Returns:
        ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_bytes`` and the base32 SHA-1
        ``payload_digest``. Responses include the ``payload``. Revisits instead have the response's
        page id in ``refers_to`` and its record id in ``refers_to_record``.
    """
    files = repartition_by_file(store.read(MANIFEST))
    read_partition = partial(_read_files, root=store.root)
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload and the ``original`` it refers to."""
    original = F.max(struct("key", "url")).alias("original")
    originals = index.groupBy("digest").agg(original, count("*").alias("n_rows"))
    originals = originals.where("n_rows > 1")
    duplicates = lookup(
        index.select("key", "digest"), originals, ["digest"], "inner", sizes=originals
    )
    return duplicates.where("key <> original.key").select("key", "original")


def _write_files(
    batches: Iterable[pa.RecordBatch],
    root: str,
    folder: str,
    date: str,
    min_revisit_bytes: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for chunk in chunk_batches(batches, "payload") for row in chunk.to_pylist()
    )
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        records = _assign_file_numbers(
            _build_records(shard_rows, date, min_revisit_bytes), file_bytes
        )
        for file_number, file_records in groupby(records, itemgetter(0)):
            file_name = f"pages-{shard:06d}-{file_number:05d}.warc.gz"
            warcinfo = build_warcinfo_record(file_name, date)
            entry = {
                "path": f"{folder}/{file_name}",
                "n_records": 0,
                "n_bytes": len(warcinfo),
            }
            checksum = hashlib.sha256(warcinfo)
            with whole_file(root, entry["path"]) as stream:
                stream.write(warcinfo)
                for _, page_id, record in file_records:
                    checksum.update(record)
                    entry["n_bytes"] += stream.write(record)
                    entry["n_records"] += 1
                    entry["last_page_id"] = page_id
                    entry.setdefault("first_page_id", page_id)
            entry["sha256"] = checksum.hexdigest()
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _build_records(
    rows: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[tuple]:
    """Yield each page's id and compressed record from sorted pages and revisit markers."""
    for (key, copy_index), group_rows in groupby(rows, itemgetter("key", "first_copy")):
        original = None
        for row in group_rows:
            if marker := row["original"]:
                original = Capture(**marker["key"], url=marker["url"])
                continue
            page = Capture(**key, url=row["url"], copy=copy_index)
            if copy_index and not original and len(row["payload"]) >= min_revisit_bytes:
                original = page._replace(copy=0)
            yield page.page_id, build_page_record(page, row["payload"], original, date)
            copy_index += 1


def _assign_file_numbers(records: Iterable[tuple], file_bytes: int) -> Iterator[tuple]:
    """Prefix each record with its file number, rolling over to a new file at ``file_bytes``."""
    file_number = n_bytes = 0
    for page_id, record in records:
        if n_bytes and n_bytes + len(record) > file_bytes:
            file_number, n_bytes = file_number + 1, 0
        n_bytes += len(record)
        yield file_number, page_id, record


def _read_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_folder(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pages, n_bytes, n_records = [], 0, 0
        with filesystem.open_input_stream(
            f"{base_path}/{entry['path']}", compression=None
        ) as stream:
            for page in read_pages(stream):
                pages.append(page)
                n_records += 1
                n_bytes += page["payload_bytes"] + _HEADER_BYTES
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                    pages, n_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['path']} has {n_records} of {entry['n_records']} records"
            )
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
