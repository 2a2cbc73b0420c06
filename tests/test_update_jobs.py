"""Tests for the persisted output and return values of staging, import, merge and refresh jobs."""

import csv
import json
from collections import Counter
from itertools import product

import pytest
from tests.support import (
    MONDAY,
    get_file_mtimes,
    parse,
    collect_sorted_rows,
    stop,
    read_table_rows,
    write_tables,
)
from tilegrid import Store
from tilegrid.jobs import ingest, refresh
from tilegrid.sources.exports import EXPORT_SCHEMA, FORMATS, read_export

ROWS = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d"), (3, 1, "d")]
CHANGES = [
    (1, 1, 2, "U", "z", None, MONDAY),
    (2, 2, 1, "D", None, None, MONDAY),
    (3, 3, 1, "U", "d", "", MONDAY),
    (4, 4, 1, "I", "e", None, MONDAY),
]


def test_staging_accepts_or_quarantines_every_row(spark, awkward, empty, output):
    staged = ingest.stage_source_rows(spark, awkward, output).collect()
    store = Store(spark, output)
    cells_by_row_id = {r[0]: r[2] for r in read_table_rows(awkward, "source_rows")}
    accepted = Counter(row[1:5] for row in staged if row.status == "ok")
    assert Counter(collect_sorted_rows(store.read("rows"))) == accepted
    rejected = [
        (r.row_id, cells_by_row_id[r.row_id], r.status)
        for r in staged
        if r.status != "ok"
    ]
    assert collect_sorted_rows(
        store.read("quarantine"), "row_id", "cells", "status"
    ) == sorted(rejected)

    ingest.stage_source_rows(spark, empty, output)
    assert all(
        Store(spark, output).read(name).isEmpty() for name in ("rows", "quarantine")
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_special_character_combinations_round_trip(spark, output, file_format):
    special_chars = '"\\,\n\r \0\ufeff\u2028#'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    records = [(n, "1", text, text[::-1]) for n, text in enumerate(values)]
    writer = spark.createDataFrame(records, EXPORT_SCHEMA).write
    writer.save(output, file_format, **FORMATS[file_format])
    assert (
        collect_sorted_rows(read_export(spark, output, file_format).drop("malformed"))
        == records
    )


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b"chart_id,id,value,url\r\n1,1,a,/a\r\n1,2,b,\r\n"
    )
    records_df = read_export(spark, str(tmp_path), "csv")
    assert collect_sorted_rows(records_df, "value", "url") == [("a", "/a"), ("b", None)]


def test_rejects_unknown_export_format(spark, empty):
    with pytest.raises(ValueError, match="format"):
        ingest.render_export(spark, empty, "xml")


def test_merge_reports_ambiguous_keys_without_modifying_input(spark, tmp_path, output):
    changes = [*CHANGES, CHANGES[0], (5, 3, 1, "U", "y", None, MONDAY)]
    input_dir = write_tables(tmp_path / "tables", chart_rows=ROWS, row_changes=changes)
    original_mtimes = get_file_mtimes(input_dir)
    merged_df = refresh.merge_update(spark, input_dir, output)
    store = Store(spark, output)
    assert collect_sorted_rows(store.read("rows")) == collect_sorted_rows(merged_df)
    assert collect_sorted_rows(store.read("ambiguous_keys")) == [(3, 1, 2)]
    assert get_file_mtimes(input_dir) == original_mtimes
