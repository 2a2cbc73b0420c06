"""Queries that rank chart values and assign colors to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tilegrid.operators import ranking
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import lookup, salted_lookup
from tilegrid.operators.legends import assign_value_colors
from tilegrid.operators.palettes import explode_color_lists
from tilegrid.operators.settings import chart_settings, palette_slots, with_stored_sets
from tilegrid.operators.slots import assign_stable_slots
from tilegrid.sources.tables import read_rows, read_table

EIGHT_COLORS = "#c9452f #e3a72b #1f7a85 #35589c #5f9a3e #8b4aa8 #d9739f #7a5c3a".split()


def value_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart row with its value's count within the chart."""
    return ranking.with_value_count(read_rows(spark, folder))


def rank_by_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart row with its value's minimum id and first-occurrence rank in the chart."""
    return ranking.with_first_rank(read_rows(spark, folder))


def rank_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart row with its value's count and frequency rank across the whole table."""
    return ranking.with_frequency_rank(read_rows(spark, folder), by=())


def assign_first(spark: SparkSession, folder: str) -> DataFrame:
    """Color chart rows by assigning each chart's color list to values by first occurrence."""
    color_lists = read_table(spark, folder, "charts").select("chart_id", "color_list")
    return ranking.assign_first(
        read_rows(spark, folder), explode_color_lists(color_lists, "color_list")
    )


def assign_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Color chart rows by assigning eight colors to the most frequent values in the whole table."""
    return ranking.assign_colors_by_frequency(
        read_rows(spark, folder), EIGHT_COLORS, by=()
    )


def bucket_others(spark: SparkSession, folder: str, n_slots: int = 5) -> DataFrame:
    """Add a label and CSS class to rows of known charts, bucketing non-top values as "others"."""
    rows = read_rows(spark, folder)
    counts = ranking.value_counts(rows)
    labels = chart_settings(read_table(spark, folder, "charts")).select(
        "chart_id", "others_label"
    )
    top_values = ranking.top_values(counts, n_slots).drop("n_rows")
    values = lookup(counts, top_values, ["chart_id", "value"])
    values = salted_lookup(values, labels, CHART_KEY, "inner", like=rows)
    labeled = ranking.join_values_to_rows(rows, values, how="inner")
    is_other = expr("rank IS NULL OR id IS NULL")
    return ranking.bucket_others(labeled, is_other, "others_label").select(
        *rows.columns, "is_other", "label", "css_class"
    )


def rank_to_color(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rank and color of each chart value, using the chart's rank mode and palette."""
    settings = chart_settings(read_table(spark, folder, "charts"))
    slots = palette_slots(settings, read_table(spark, folder, "colors"))
    settings = with_stored_sets(settings, read_table(spark, folder, "color_sets"))
    styles = settings.select("chart_id", "rank_mode", "palette_mode", "palette_id")
    values = assign_value_colors(read_rows(spark, folder), styles, slots)
    return values.select("chart_id", "value", "rank", "color")


def stable_value_slots(
    spark: SparkSession, folder: str, legend_size: int = 5
) -> DataFrame:
    """Assign each value a color slot that is stable across charts and unique within each legend."""
    return assign_stable_slots(read_rows(spark, folder), legend_size)
