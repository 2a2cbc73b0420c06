import base64
import gzip
import hashlib
import random
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import Stop, collect_sorted_rows, stop, read_table_rows
from tilegrid.llm import queries
from tilegrid.llm.warc import MANIFEST, read_warc, write_warc
from tilegrid.sources.store import Store


def create_pages_df(spark, rows):
    schema = "page_id BIGINT, url STRING, html STRING"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def list_manifest_files(store):
    root = Path(store.root.removeprefix("file:"))
    return [
        (root / entry.path, entry)
        for entry in store.read(MANIFEST).orderBy("path").collect()
    ]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [
        (i * i * 1000, f"http://example.org/{i}", generate_text(rng, 60))
        for i in range(120)
    ]
    first, second = (
        list_manifest_files(
            write_warc(pages, str(tmp_path / name), shard_bytes=30_000, file_bytes=5000)
        )
        for name, pages in [
            ("a", create_pages_df(spark, rows)),
            ("b", create_pages_df(spark, rows[::-1]).repartition(5)),
        ]
    )
    contents = [
        [(f.name, f.read_bytes()) for f, _ in files] for files in (first, second)
    ]
    assert contents[0] == contents[1]
    assert sorted(first[0][0].parent.iterdir()) == [file for file, _ in first]
    assert 2 < len({file.name.split("-")[1] for file, _ in first}) < len(first)
    page_ids = []
    for file, entry in first:
        data = file.read_bytes()
        ids = [
            int(i) for i in re.findall(rb"\nWARC-Page-ID: (\d+)", gzip.decompress(data))
        ]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert entry[1:] == (
            len(ids),
            len(data),
            hashlib.sha256(data).hexdigest(),
            ids[0],
            ids[-1],
        )
        assert len(data) < 5000 + 400
        page_ids += ids
    assert page_ids == [row[0] for row in rows]


def test_edge_case_rows(spark, output):
    # Inject fake WARC headers to verify that they are treated as data.
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = "é" * 3_000_000
    rows = [
        (0, "http://a/\r\nWARC-Type: x é", fake_headers),
        (1, None, None),
        (2, "", ""),
        (3, "http://c/", long_html),
        *[(4, "http://d/", "twice")] * 2,
        (None, "http://e/", long_html),
    ]
    records = read_warc(write_warc(create_pages_df(spark, rows), output))
    columns = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload"]
    assert collect_sorted_rows(records, *columns) == [
        (
            0,
            "response",
            None,
            "http://a/%0D%0AWARC-Type:%20x%20%C3%A9",
            35,
            fake_headers.encode(),
        ),
        (1, "revisit", 2, "about:blank", 0, None),
        (2, "response", None, "about:blank", 0, b""),
        (3, "response", None, "http://c/", 6_000_000, long_html.encode()),
        (4, "response", None, "http://d/", 5, b"twice"),
        (4, "revisit", 4, "http://d/", 5, None),
        (None, "revisit", 3, "http://e/", 6_000_000, None),
    ]
    targets = dict(collect_sorted_rows(records, "record_id", "refers_to_record"))
    assert len(targets) == len(rows)
    assert all(targets[target] is None for target in targets.values() if target)


def test_heavily_duplicated_rows_are_distributed_across_shards(spark):
    rows = [
        *[(1, "u", "shared")] * 45,
        (2, "u", "shared"),
        *[(3, "u", "own")] * 45,
        (4, "u", ""),
    ]
    store = write_warc(create_pages_df(spark, rows), shard_bytes=5000)
    assert max(entry.n_records for _, entry in list_manifest_files(store)) < 20
    records = read_warc(store)
    expected = [*[(1, 2)] * 45, (2, None), *[(3, 3)] * 44, (3, None), (4, None)]
    assert collect_sorted_rows(records, "page_id", "refers_to") == expected
    targets = dict(collect_sorted_rows(records, "record_id", "refers_to_record"))
    assert len(targets) == len(rows)
    assert all(targets[target] is None for target in targets.values() if target)


def test_small_payloads_are_not_deduplicated(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records = read_warc(write_warc(create_pages_df(spark, rows), min_revisit_bytes=3))
    assert collect_sorted_rows(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_failed_write_preserves_archive_and_corruption_is_detected(spark, output):
    write_warc(create_pages_df(spark, [(1, "u", "old page")]), output)
    with patch.object(Store, "commit", stop), pytest.raises(Stop):
        write_warc(create_pages_df(spark, [(2, "u", "new page")]), output)
    store = Store(spark, output)
    assert collect_sorted_rows(read_warc(store), "payload") == [(b"old page",)]
    [(file, _)] = list_manifest_files(store)
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"old", b"odd"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(store).collect()


def test_empty_input(spark):
    assert read_warc(write_warc(create_pages_df(spark, []))).isEmpty()


def test_query_round_trips_all_pages(spark, sample):
    pages = [(row[0], row[2].encode()) for row in read_table_rows(sample, "pages")]
    expected = [
        (
            i,
            len(html),
            base64.b32encode(hashlib.sha1(html).digest()).decode(),
            "response",
            None,
        )
        for i, html in sorted(pages)
    ]
    assert collect_sorted_rows(queries.archived_pages(spark, sample)) == expected
