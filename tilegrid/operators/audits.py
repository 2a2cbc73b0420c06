"""Audit reports on palette coverage, similar colors and text that is unsafe to render."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct, when

from tilegrid.functions.colors import CHANNELS, parse_rgb_channels, is_rgb
from tilegrid.functions.markup import COLOR_TOKEN, is_safe_link
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import salted_lookup
from tilegrid.operators.ordering import top_per_group
from tilegrid.operators.ranking import value_stats
from tilegrid.operators.settings import others_label
from tilegrid.sources.scratch import materialize


def palette_coverage(items: DataFrame, n_slots: int, percent: int) -> DataFrame:
    """Count the items that fall into "others" with ``n_slots`` colors, per chart and ranking.

    ``colors_needed`` is the smallest palette size that covers ``percent`` of the items. It is
    computed over tiers of values with equal frequency; N items have fewer than sqrt(2N) tiers.
    """
    stats = materialize(value_stats(items))
    first_seen_values = top_per_group(stats, n_slots, ["first_id"], CHART_KEY)
    first_seen_coverage = first_seen_values.groupBy(*CHART_KEY).agg(
        expr("sum(n_rows) AS _first")
    )

    running_window = (
        "OVER (PARTITION BY chart_id ORDER BY n_rows DESC ROWS UNBOUNDED PRECEDING)"
    )
    tiers = (
        stats.groupBy("chart_id", "n_rows")
        .agg(expr("count(*) AS _tier"))
        .selectExpr(
            "*",
            f"sum(_tier) {running_window} - _tier AS _values_above",
            f"sum(_tier * n_rows) {running_window} - _tier * n_rows AS _items_above",
            "sum(_tier * n_rows) OVER (PARTITION BY chart_id) AS n_items",
        )
    )

    def clamp_to_tier(count_expr: str) -> str:
        return f"greatest(0, least(_tier, {count_expr}))"

    shortfall = f"(n_items * {percent} + 99) div 100 - _items_above"
    totals = tiers.groupBy("chart_id", "n_items").agg(
        expr("sum(_tier) AS n_values"),
        expr(
            f"sum(n_rows * {clamp_to_tier(f'{n_slots} - _values_above')}) AS _frequent"
        ),
        expr(
            f"sum({clamp_to_tier(f'({shortfall} + n_rows - 1) div n_rows')}) AS _needed"
        ),
    )
    return totals.join(first_seen_coverage, "chart_id").selectExpr(
        "chart_id",
        "n_items",
        "n_values",
        "n_items - _first AS others_first",
        "n_items - _frequent AS others_frequent",
        "(n_items - _frequent) / n_items AS others_share",
        "_needed AS colors_needed",
    )


def find_similar_colors(entries: DataFrame, max_distance: int) -> DataFrame:
    """Find each chart's ``#rrggbb`` entry pairs with squared RGB distance at most ``max_distance``.

    RGB space is bucketed into grid cells twice as wide as the search radius. Each entry is compared
    only with entries in the cells within that radius (at most eight), not with the whole legend.
    """
    radius = math.isqrt(max_distance)
    cell_size = 2 * radius + 1
    points = entries.filter(is_rgb("color")).withColumns(parse_rgb_channels("color"))
    point = struct("position", "color", *CHANNELS)
    grid_index = points.select("chart_id", point.alias("a"))
    probes = points.select("chart_id", point.alias("b"))
    for name in CHANNELS:
        cell_range = f"greatest(b.{name} - {radius}, 0) div {cell_size}, (b.{name} + {radius}) div {cell_size}"
        grid_index = grid_index.withColumn(name, expr(f"a.{name} div {cell_size}"))
        probes = probes.withColumn(name, expr(f"explode(sequence({cell_range}))"))
    distance = " + ".join(
        f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in CHANNELS
    )
    return (
        probes.join(grid_index, ["chart_id", *CHANNELS])
        .selectExpr(
            "chart_id",
            "a.position AS position_a",
            "b.position AS position_b",
            "a.color AS color_a",
            "b.color AS color_b",
            f"{distance} AS distance",
        )
        .filter(f"position_a < position_b AND distance <= {max_distance}")
    )


def audit_unsafe_text(df: DataFrame, charts: DataFrame) -> DataFrame:
    """Count rows whose unescaped text risks broken markup or injection, per chart and ``issue``.

    Rows are pre-aggregated, so each value is checked and joined once instead of once per row.
    """
    value, url = col("value"), col("url")
    value_counts = df.groupBy(
        "chart_id",
        "value",
        url.rlike('["<>]').alias("url_markup"),
        (url.isNotNull() & ~is_safe_link(url)).alias("url_scheme"),
    ).agg(expr("count(*) AS n_rows"), expr("min(id) AS first_id"))
    checks = {
        "value_markup": value.rlike("[<>&]"),
        "bad_class": value.rlike("^[0-9-]|[^A-Za-z0-9_-]"),
        "template_token": value.contains(COLOR_TOKEN),
        "others_clash": value == others_label(),
        "url_markup": col("url_markup"),
        "url_scheme": col("url_scheme"),
    }
    issues = array(*[when(condition, issue) for issue, condition in checks.items()])
    return (
        salted_lookup(
            value_counts, charts.select("chart_id", "others_label"), CHART_KEY, like=df
        )
        .select("chart_id", explode(issues).alias("issue"), "n_rows", "first_id")
        .filter("issue IS NOT NULL")
        .groupBy("chart_id", "issue")
        .agg(expr("sum(n_rows) AS n_rows"), expr("min(first_id) AS first_id"))
    )
