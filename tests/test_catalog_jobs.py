"""Test the catalog jobs against row-by-row reference implementations."""

import random
from collections import defaultdict
from itertools import count

import pytest

from tests.support import Stop, nulls_last, collect_sorted_rows, stop, read_table_rows
from tilegrid import Catalog, ChartOptions, draw_charts
from tilegrid.jobs.catalog import catalog_load, catalog_replay_inserts, load_palettes
from tilegrid.operators import claims as claiming
from tilegrid.operators.claims import resolve_claims_in_order
from tilegrid.sources.tables import SCHEMAS


@pytest.fixture(params=["larger_sample", "awkward"])
def folder(request):
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def read_normalized_rows(folder, table):
    rows = read_table_rows(folder, table)
    return sorted([None if value == "" else value for value in row] for row in rows)


def too_long(text, max_bytes):
    return len((text or "").encode()) > max_bytes


def load_sequentially(folder):
    sets, colors = read_table_rows(folder, "color_sets"), read_table_rows(
        folder, "colors"
    )
    keys = count(max(row[0] for row in sets + colors) + 1)
    uploads, rejected_ids = defaultdict(list), []
    for line in read_normalized_rows(folder, "palette_uploads"):
        uploads[line[1] or ""].append(line)
    for name, lines in sorted(uploads.items()):
        entries = {
            (position, color)
            for _, _, position, color, _ in lines
            if position is not None
        }
        fallback_colors = {line[4] for line in lines} - {None}
        if (
            name in {"", *(row[1] for row in sets)}
            or too_long(name, 100)
            or any(too_long(color, 7) for line in lines for color in line[3:])
            or len(entries) > len(dict(entries))
            or len(fallback_colors) > 1
        ):
            rejected_ids += [line[0] for line in lines]
        else:
            sets.append((next(keys), name, min(fallback_colors, default="#000000")))
            colors += [(next(keys), color, sets[-1][0]) for _, color in sorted(entries)]
    return sorted(sets), sorted(colors), sorted(rejected_ids)


def insert_sequentially(folder):
    sets = {row[0]: row for row in read_table_rows(folder, "color_sets")}
    colors = {row[0]: row for row in read_table_rows(folder, "colors")}
    set_inserts = read_normalized_rows(folder, "set_inserts")
    color_inserts = read_normalized_rows(folder, "color_inserts")
    keys = count(
        max(*sets, *colors, *(row[1] or 0 for row in set_inserts + color_inserts)) + 1
    )
    outcomes = []

    def try_insert(table_name, table, insert_id, row, violations):
        status = next(
            (status for status, failed in violations.items() if failed), "accepted"
        )
        outcomes.append((table_name, insert_id, row[0], status))
        if status == "accepted":
            table[row[0]] = row

    for insert_id, key, name, fallback in set_inserts:
        key = next(keys) if key is None else key
        violations = {
            "too_long": too_long(name, 100) or too_long(fallback, 7),
            "duplicate_key": key in sets,
            "duplicate_name": name and any(name == row[1] for row in sets.values()),
        }
        try_insert(
            "color_sets",
            sets,
            insert_id,
            (key, name, fallback or "#000000"),
            violations,
        )
    for insert_id, key, color, parent in color_inserts:
        key = next(keys) if key is None else key
        violations = {
            "too_long": too_long(color, 7),
            "duplicate_key": key in colors,
            "no_parent": parent is not None and parent not in sets,
        }
        try_insert("colors", colors, insert_id, (key, color, parent), violations)
    return sorted(sets.values()), sorted(colors.values()), outcomes


def test_bulk_load_matches_reference(spark, folder, output):
    sets, colors, rejected_ids = load_sequentially(folder)
    existing_sets = read_table_rows(folder, "color_sets")
    assert rejected_ids and len(sets) > len(existing_sets)
    expected = [
        (*row, *color, row not in existing_sets)
        for row in sets
        for color in [color[:2] for color in colors if color[2] == row[0]]
        or [(None, None)]
    ]
    assert collect_sorted_rows(catalog_load(spark, folder, output)) == sorted(
        expected, key=nulls_last
    )
    catalog = Catalog(spark, output)
    assert (
        collect_sorted_rows(catalog.color_sets),
        collect_sorted_rows(catalog.colors),
    ) == (sets, colors)
    quarantine = catalog.read("quarantine").filter("reason IS NOT NULL")
    assert [
        line_id for (line_id,) in collect_sorted_rows(quarantine, "line_id")
    ] == rejected_ids


def test_load_is_atomic_and_idempotent(spark, output, monkeypatch):
    lines = [
        (1, "warm", 5, "orange", None),
        (2, "warm", 1, "red", ""),
        (3, "default set", 1, "red", None),
    ]
    upload = spark.createDataFrame(lines, SCHEMAS["palette_uploads"])
    catalog = Catalog.fresh(spark, output)
    with monkeypatch.context() as patcher, pytest.raises(Stop):
        patcher.setattr(catalog, "commit", stop)
        load_palettes(catalog, upload)
    unchanged = Catalog(spark, output)
    assert (unchanged.color_sets.count(), unchanged.colors.count()) == (1, 19)

    for _ in range(2):
        catalog = Catalog(spark, output)
        load_palettes(catalog, upload)
        assert collect_sorted_rows(catalog.color_sets)[1:] == [(21, "warm", "#000000")]
        assert collect_sorted_rows(catalog.colors)[19:] == [
            (22, "red", 21),
            (23, "orange", 21),
        ]
    source = spark.range(1, 4).selectExpr("id", "id", "NULL")
    drawing = draw_charts(source, ChartOptions(palette_name="warm"), catalog=output)
    assert collect_sorted_rows(drawing.tiles, "id", "fill") == [
        (1, "red"),
        (2, "orange"),
        (3, "#000000"),
    ]


def test_replayed_inserts_match_reference(spark, folder, output):
    sets, colors, outcomes = insert_sequentially(folder)
    assert len({outcome[3] for outcome in outcomes}) == 5
    assert (
        collect_sorted_rows(catalog_replay_inserts(spark, folder, output)) == outcomes
    )
    catalog = Catalog(spark, output)
    assert (
        collect_sorted_rows(catalog.color_sets),
        collect_sorted_rows(catalog.colors),
    ) == (sets, colors)
    failed = [outcome for outcome in outcomes if outcome[3] != "accepted"]
    assert collect_sorted_rows(catalog.read("quarantine").drop("content")) == failed


def chain(length):
    """Generate claims that each conflict with the next on key or name."""
    return [(n, n // 2, (n + 1) // 2) for n in range(length)]


def tangle(length):
    """Generate claims where about half share one hot key and the rest conflict at random."""
    rng, names = random.Random(3), [None, *range(40)]
    return [
        (n, rng.choice([0, rng.randrange(50)]), rng.choice(names))
        for n in range(length)
    ]


def assert_winners_match_reference(spark, claims):
    expected = []
    for claim in claims:
        if not any(
            claim[1] == key or claim[2] == name is not None for _, key, name in expected
        ):
            expected.append(claim)
    df = spark.createDataFrame(claims, "statement INT, key INT, name INT")
    assert (
        collect_sorted_rows(resolve_claims_in_order(df, "statement", ["key", "name"]))
        == expected
    )


def test_resolves_long_conflict_chain(spark):
    assert_winners_match_reference(spark, chain(3001))


@pytest.mark.parametrize("claims", [chain(130), tangle(150)], ids=["chain", "tangle"])
def test_resolves_conflicts_across_blocks(spark, claims, at_scale):
    assert_winners_match_reference(spark, claims)


def test_replayed_row_count_is_linear_in_chain_length(spark, at_scale, monkeypatch):
    replayed_rows = spark.sparkContext.accumulator(0)
    original_replay = claiming._replay_block

    def count_and_replay(block, *columns):
        replayed_rows.add(block.num_rows)
        return original_replay(block, *columns)

    monkeypatch.setattr(claiming, "_replay_block", count_and_replay)
    assert_winners_match_reference(spark, chain(8 * claiming.CLAIMS_PER_BLOCK))
    assert 8 <= replayed_rows.value / claiming.CLAIMS_PER_BLOCK <= 3 * 8
