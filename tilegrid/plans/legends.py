"""Queries that build legends: per chart, per dashboard, per day, and across a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tilegrid.operators import legends
from tilegrid.operators.changes import counts_around_changes
from tilegrid.operators.items import filter_valid_items
from tilegrid.operators.palettes import max_palette_size
from tilegrid.operators.settings import (
    STYLE_COLUMNS,
    chart_settings,
    palette_slots,
    with_set_lengths,
    with_stored_sets,
)
from tilegrid.operators.sketches import estimate_top_values
from tilegrid.options import DEFAULT_SLOTS
from tilegrid.sources.scratch import materialize
from tilegrid.sources.tables import read_changes, read_rows, read_table


def legend_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Build each chart's legend from its options: colored values, then the "others" entry."""
    colors = read_table(spark, folder, "colors")
    settings = chart_settings(read_table(spark, folder, "charts"))
    slots = palette_slots(settings, colors)
    settings = with_stored_sets(settings, read_table(spark, folder, "color_sets"))
    styles = with_set_lengths(settings.dropna(subset="palette_id"), colors).select(
        *STYLE_COLUMNS
    )
    styles = materialize(styles)
    stats = legends.stats_with_styles(
        filter_valid_items(read_rows(spark, folder)), styles
    )
    return legends.legend_entries(stats, slots, max_palette_size(styles)).selectExpr(
        "chart_id", "position", "label", "color", "is_other", "n_rows AS n_items"
    )


def dashboard_shared_legend(
    spark: SparkSession, folder: str, n_slots: int = 7
) -> DataFrame:
    """Return each value's slot in both the shared dashboard legend and its own chart's legend."""
    dashboards = (
        read_table(spark, folder, "charts").select("chart_id", "dashboard_id").dropna()
    )
    return legends.shared_legend(
        read_rows(spark, folder), dashboards, "dashboard_id", n_slots
    )


def legend_history(spark: SparkSession, folder: str, n_slots: int = 5) -> DataFrame:
    """Return each chart's most frequent values as of each load day, with previous positions."""
    rows = read_rows(spark, folder, "loaded_at").withColumn(
        "load_day", to_date("loaded_at")
    )
    return legends.legend_history(rows, "load_day", n_slots)


def keep_colors_on_refresh(
    spark: SparkSession, folder: str, n_slots: int = 7
) -> DataFrame:
    """Return legends before and after the row changes, preserving the slots of retained values."""
    counts = counts_around_changes(
        read_rows(spark, folder), read_changes(spark, folder)
    )
    counts = materialize(counts)
    before, after = (
        counts.selectExpr("chart_id", "value", f"{count_col} AS n_rows").filter(
            "n_rows > 0"
        )
        for count_col in ("n_before", "n_after")
    )
    return legends.carry_over_slots(before, after, n_slots)


def approx_top_values(
    spark: SparkSession, folder: str, n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Estimate the most frequent values in the whole table without counting every value."""
    return estimate_top_values(read_rows(spark, folder).select("value"), n_slots)
