"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tilegrid.operators import claims, drawing, families, graphs, joins, ordering
from tilegrid.sources.tables import SCHEMAS

ITEM_SCHEMA = "chart_id BIGINT, id BIGINT, value STRING, url STRING"
MONDAY = datetime(2026, 3, 2)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def create_arrow_table(name: str, rows: list[tuple | dict]) -> pa.Table:
    """An input table from tuples or dicts. Columns that a row leaves out are null."""
    columns = dict(column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[kind] for column, kind in columns.items()})
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=False)) for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: list[tuple | dict]) -> str:
    """Write every input table to a folder; those not given are empty."""
    for name in SCHEMAS:
        table = create_arrow_table(name, tables.get(name, []))
        (folder / f"{name}.parquet").mkdir(parents=True)
        half = table.num_rows // 2
        for index, part in enumerate([table[:half], table[half:]]):
            pq.write_table(part, folder / f"{name}.parquet" / f"part-{index}.parquet")
    return str(folder)


def read_table_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def read_items_by_chart(folder: str) -> dict[int, list[tuple]]:
    """The ``(id, value, url)`` of each chart's items in id order, worked out in plain Python."""
    rows = read_table_rows(folder, "chart_rows")
    claims = Counter(row[:2] for row in rows)
    charts = defaultdict(list)
    for chart_id, item_id, value, url, *_ in rows:
        if item_id is not None and item_id > 0 and claims[chart_id, item_id] == 1:
            charts[chart_id].append((item_id, value or None, url or None))
    return {chart_id: sorted(items) for chart_id, items in charts.items()}


def sort_by_frequency(values: list[str | None]) -> list[str | None]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value is None, value))


def nulls_last(row: tuple) -> list[tuple]:
    return [(cell is None, cell) for cell in row]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows of a frame as sorted tuples."""
    rows = (frame.select(*columns) if columns else frame).collect()
    return sorted(map(tuple, rows), key=nulls_last)


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert equal column names, column types and rows, in any row order."""
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        expected = database.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    found, wanted = (
        Counter(zip(*t.to_pydict().values(), strict=True)) for t in (actual, expected)
    )
    assert (
        found == wanted
    ), f"extra: {[*found - wanted][:3]}, missing: {[*wanted - found][:3]}"


def parse(document: str) -> ElementTree.Element:
    """Parse a document strictly, so that any injected or unbalanced markup is an error."""
    return ElementTree.fromstring(f'<page xmlns:xlink="xlink">{document}</page>')


def get_element_texts(page: ElementTree.Element, tag: str) -> list[str | None]:
    return [element.text for element in page.iter(tag)]


def get_fill_colors(page: ElementTree.Element) -> list[str]:
    """The color in which a browser would paint each square."""
    rules = [
        re.fullmatch(r" \.(\w+) \{ fill: (.*); \} ", rule)
        for rule in get_element_texts(page, "style")
    ]
    colors = dict(rule.groups() for rule in rules)
    assert len(colors) == len(rules)
    return [colors[square.get("class")] for square in page.iter("rect")]


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict:
    """Run ``check`` for every selected case that uses a fixture, and return the outcomes."""
    cases = [
        case
        for case in request.session.items
        if request.fixturename in case.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        names = [case.callspec.params["name"] for case in cases]
        return {name: pool.submit(check, name) for name in names}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    """Shrink every size threshold, so that a few rows take the paths meant for billions."""
    with (
        patch.multiple(
            ordering, SMALL_INPUT_BYTES=0, ROWS_PER_SAMPLE=4, CUTS_PER_PARTITION=2
        ),
        patch.multiple(joins, MIN_SALTED_BYTES=0, ROWS_PER_SALT=20),
        patch.multiple(drawing, ITEMS_PER_PART=100),
        patch.multiple(claims, CLAIMS_PER_BLOCK=40),
        patch.multiple(graphs, EDGES_PER_BLOCK=60),
        patch.multiple(families, FIRST_LEADERS=1, FIRST_COMPARISONS=1, TILE_SIDE=3),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


class Stop(Exception):
    """Stands in for a crash."""


def stop(*_: object, **__: object) -> None:
    raise Stop
