"""Tests for column pruning, predicate pushdown and shuffle avoidance in physical plans."""

import re

import pytest

from tilegrid import ChartOptions, draw_charts
from tilegrid.cli import get_chart_commands


@pytest.fixture
def plan_of(spark, sample, capsys):
    def get_physical_plan(name):
        get_chart_commands()[name](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("canvas_size", {"chart_id"}),
        ("empty_fallback", {"chart_id"}),
        ("grid_layout", {"chart_id", "id"}),
        ("grid_holes", {"chart_id", "id"}),
        ("percent_chart", {"chart_id", "value"}),
        ("rank_by_first", {"chart_id", "id", "value"}),
    ],
)
def test_chart_rows_scan_prunes_unused_columns(plan_of, name, columns):
    read_schemas = re.findall(
        r"chart_rows\.parquet.*?ReadSchema: struct<(.*?)>", plan_of(name), re.DOTALL
    )
    assert set(re.findall(r"(\w+):", " ".join(read_schemas))) == columns


@pytest.mark.parametrize(
    "name", ["grid_layout", "tile_markup", "zoom_overview", "sampled_preview"]
)
def test_id_filter_is_pushed_down(plan_of, name):
    assert "GreaterThan(id,0)" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["grid_layout", "axis_ticks", "palette_from_list", "width_violations"]
)
def test_row_level_transformations_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "tile_markup",
            "percent_chart",
            "sampled_preview",
            "legend_entries",
            "style_rules",
        ),
        *("legend_markup", "assign_first", "palette_usage"),
    ],
)
def test_per_chart_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_tiles_broadcast_join_only_colored_values_without_shuffle(spark, capsys):
    drawing = draw_charts(
        spark.range(1, 5001).selectExpr("id", "id", "NULL"), ChartOptions()
    )
    drawing.tiles.explain("formatted")
    plan = capsys.readouterr().out
    assert drawing.legend.filter("NOT is_other").count() == 19
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange\b", plan)
