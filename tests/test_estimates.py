"""Tests for the error bounds and invariants of approximate and heuristic queries."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    sort_by_frequency,
    read_items_by_chart,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)
from tilegrid import Store
from tilegrid.jobs import summaries
from tilegrid.operators import clustering, sketches
from tilegrid.operators.families import find_palette_families
from tilegrid.operators.graphs import connected_components
from tilegrid.plans.layout import sampled_preview
from tilegrid.plans.legends import approx_top_values
from tilegrid.plans.ranking import stable_value_slots


def test_merges_sketches_across_overlapping_loads(spark, awkward, tmp_path, output):
    rows = read_table_rows(awkward, "chart_rows")
    charts = read_table_rows(awkward, "charts")
    for name, batch in {"first": rows[:700], "second": rows[500:]}.items():
        input_dir = write_tables(tmp_path / name, chart_rows=batch, charts=charts)
        estimates_df = summaries.approx_distinct_values(spark, input_dir, output)
    dashboard_by_chart = dict(chart[:2] for chart in charts)
    values_by_scope = defaultdict(set)
    for chart_id, _, value, *_ in rows:
        for scope in (
            ("all", 0),
            ("chart", chart_id),
            ("dashboard", dashboard_by_chart.get(chart_id)),
        ):
            values_by_scope[scope].add(value or None)
    del values_by_scope["dashboard", None]
    assert collect_sorted_rows(estimates_df) == sorted(
        (*scope, len(values)) for scope, values in values_by_scope.items()
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS chart_id", "string(id) AS value")
    sketches_df = sketches.build_value_sketches(df)
    assert all(len(row.sketch) < 66_000 for row in sketches_df.collect())
    ((estimate,),) = collect_sorted_rows(sketches.estimate_distinct(sketches_df, []))
    assert estimate == pytest.approx(200_000, rel=0.05)
    union_sketches_df = sketches.build_value_sketches(df.union(df).repartition(5))
    assert collect_sorted_rows(sketches.estimate_distinct(union_sketches_df, [])) == [
        (estimate,)
    ]


def test_top_values_are_exact_when_all_values_are_tracked(spark, awkward):
    values = [row[2] or None for row in read_table_rows(awkward, "chart_rows")]
    expected = [
        (n, v, values.count(v)) for n, v in enumerate(sort_by_frequency(values)[:19], 1)
    ]
    assert collect_sorted_rows(approx_top_values(spark, awkward)) == expected


@pytest.mark.parametrize(
    "value", ["IF(id % 3 = 0, id % 90 * (id % 7), id)", "id", "nullif(id % 3, 0)"]
)
def test_top_values_are_within_error_bound(spark, value):
    df = spark.range(0, 150_000, 1, 3).selectExpr(f"string({value}) AS value")
    counts = Counter(df.toArrow()["value"].to_pylist())
    max_error = 0.0005 * 150_000
    estimates = dict(
        collect_sorted_rows(sketches.estimate_top_values(df, 19), "value", "est_count")
    )
    assert len(estimates) == min(19, len(counts))
    assert all(
        value in counts and abs(n - counts[value]) <= max_error
        for value, n in estimates.items()
    )
    max_omitted_count = max(
        (n for value, n in counts.items() if value not in estimates), default=0
    )
    assert (
        max_omitted_count <= min(counts[value] for value in estimates) + 2 * max_error
    )


def test_preview_is_sequentially_numbered_subset_of_items(spark, awkward):
    previews = defaultdict(list)
    for chart_id, preview_id, *item, x, y in collect_sorted_rows(
        sampled_preview(spark, awkward)
    ):
        index = len(previews[chart_id])
        assert (preview_id, x, y) == (
            index + 1,
            index // 15 * 22 + 2,
            index % 15 * 22 + 24,
        )
        previews[chart_id].append(tuple(item))
    for chart_id, items in read_items_by_chart(awkward).items():
        preview = previews.pop(chart_id)
        assert len(preview) == min(300, len(items))
        assert preview == [item[:2] for item in items if item[:2] in preview]
    assert not previews


def test_stable_slots_form_valid_greedy_coloring(spark, larger_sample):
    values_by_chart = defaultdict(list)
    neighbors = defaultdict(set)
    chart_counts = Counter()
    for chart_id, _, value, *_ in read_table_rows(larger_sample, "chart_rows"):
        if value:
            values_by_chart[chart_id].append(value)
    for values in values_by_chart.values():
        legend = sort_by_frequency(values)[:5]
        chart_counts.update(legend)
        for value in legend:
            neighbors[value] |= set(legend) - {value}

    result = collect_sorted_rows(stable_value_slots(spark, larger_sample))
    expected = [
        (value, chart_counts[value], len(neighbors[value]))
        for value in sorted(chart_counts)
    ]
    assert [row[:3] for row in result] == expected
    slots = {row[0]: row[3] for row in result}
    for value, slot in slots.items():
        neighbor_slots = {slots[neighbor] for neighbor in neighbors[value]}
        assert (
            slot >= 1
            and slot not in neighbor_slots
            and neighbor_slots >= set(range(1, slot))
        )


def test_stable_slots_are_independent_of_block_count(spark, awkward, request):
    single_block_result = collect_sorted_rows(stable_value_slots(spark, awkward))
    request.getfixturevalue("at_scale")
    assert (
        collect_sorted_rows(stable_value_slots(spark, awkward)) == single_block_result
    )


def test_finds_connected_components_of_long_chain_and_star(spark):
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1100)]
    labels_df = connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    components = defaultdict(list)
    for node, component in collect_sorted_rows(labels_df):
        components[component].append(node)
    assert sorted(components.values()) == [list(range(401)), list(range(1000, 1100))]


@pytest.mark.parametrize("overlap", [Fraction(3, 5), Fraction(1, 2)], ids=str)
def test_palette_families_match_brute_force_with_large_buckets(
    spark, at_scale, overlap
):
    rng = random.Random(5)
    palettes = [set(rng.sample(range(16), rng.randrange(9))) for _ in range(90)]
    # Add near-duplicates of a few palettes, each with up to three unique colors.
    palettes += [
        palettes[n % 6] | {f"{n}/{k}" for k in range(n % 4)} for n in range(36)
    ]
    family_ids = list(range(len(palettes)))
    for (i, a), (j, b) in combinations(enumerate(palettes), 2):
        if a & b and len(a & b) >= overlap * len(a | b):
            merged_ids = {family_ids[i], family_ids[j]}
            family_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in family_ids
            ]
    color_rows = [
        (key, str(color)) for key, palette in enumerate(palettes) for color in palette
    ]
    families_df = find_palette_families(
        spark.range(len(palettes)).toDF("color_set_id"),
        spark.createDataFrame(color_rows, "color_set_id BIGINT, color STRING"),
        overlap,
    )
    expected = [
        (n, len(palettes[n]), f, family_ids.count(f)) for n, f in enumerate(family_ids)
    ]
    assert collect_sorted_rows(families_df) == expected


def test_learned_palette_converges_and_is_no_worse_than_uniform_grid(
    spark, larger_sample, output
):
    hex_digits = set("0123456789abcdefABCDEF")
    raw_colors = [
        color or "" for _, color, _ in read_table_rows(larger_sample, "colors")
    ]
    valid_colors = [
        c
        for c in raw_colors
        if len(c) == 7 and c[0] == "#" and set(c[1:]) <= hex_digits
    ]
    points = np.array([list(bytes.fromhex(color[1:])) for color in valid_colors])
    palette = collect_sorted_rows(summaries.learn_palette(spark, larger_sample, output))

    centers = np.array([row[2:5] for row in palette])
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    cluster_ids = distances.argmin(axis=1)
    assert [row[0] for row in palette] == list(range(1, 20))
    assert [row[5] for row in palette] == sorted(np.bincount(cluster_ids), reverse=True)
    for index, (_, color, *center, _) in enumerate(palette):
        assert math.dist(center, points[cluster_ids == index].mean(axis=0)) <= 3
        assert (
            color == "#" + bytes(math.floor(channel + 0.5) for channel in center).hex()
        )
    cell_ids = (points // [86, 86, 128]) @ [6, 2, 1]
    assert distances.min(axis=1).sum() <= sum(
        points[cell_ids == n].var(axis=0).sum() * (cell_ids == n).sum()
        for n in set(cell_ids)
    )
    assert collect_sorted_rows(Store(spark, output).read("palette")) == palette


def test_learned_palette_is_exact_for_few_colors_regardless_of_order(spark):
    inputs = [
        "#000000",
        "#000001",
        "#000001",
        "#0000FF",
        "#0000ff",
        "#0000ff",
        "red",
        None,
    ]
    for colors in (inputs, inputs[::-1]):
        df = spark.createDataFrame([(color,) for color in colors], "color STRING")
        assert collect_sorted_rows(clustering.learn_palette(df, "color", 19)) == [
            (1, "#0000ff", 0, 0, 255, 3),
            (2, "#000001", 0, 0, 1, 2),
            (3, "#000000", 0, 0, 0, 1),
        ]
