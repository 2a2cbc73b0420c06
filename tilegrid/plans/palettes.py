"""Queries on chart options, color lists and the palette catalog."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    when,
)

from tilegrid.functions.text import ascii_lower, list_tokens, exceeds_byte_length
from tilegrid.operators import audits, families
from tilegrid.operators.items import CHART_KEY, filter_valid_items
from tilegrid.operators.joins import (
    count_rows_per_key,
    lookup,
    salted_lookup,
    union_all,
)
from tilegrid.operators.palettes import (
    COLOR_SET_KEY,
    catalog_slots,
    explode_color_lists,
    max_palette_size,
    match_stored_sets,
)
from tilegrid.operators.ranking import top_values_by_rank_mode, value_stats
from tilegrid.operators.settings import (
    chart_settings,
    invalid_option_conditions,
    uses_list,
    with_set_lengths,
    with_stored_sets,
)
from tilegrid.options import DEFAULT_SLOTS, MAX_COLOR_BYTES
from tilegrid.sources.scratch import materialize
from tilegrid.sources.tables import read_rows, read_table

NEAR_COPY_OVERLAP = Fraction(3, 5)


def resolve_options(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each chart's options into typed settings and list the names of invalid options."""
    errors = [
        when(is_invalid, option)
        for option, is_invalid in invalid_option_conditions().items()
    ]
    return _resolved_settings(spark, folder).select(
        "chart_id",
        "palette_mode",
        "rank_mode",
        col("square_size").alias("square_px"),
        col("per_column").alias("column_squares"),
        col("others_label").alias("label"),
        concat_ws(",", *errors).alias("problems"),
    )


def others_color_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chart's "others" color and whether it comes from an option or a color set."""
    origin = when(uses_list(), "option").when(isnull("palette_id"), "unknown_set")
    settings = _resolved_settings(spark, folder)
    return settings.select(
        "chart_id", origin.otherwise("set").alias("origin"), "others_color"
    )


def palette_from_list(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each chart's color list into numbered slots and flag colors over the byte limit."""
    color_lists = read_table(spark, folder, "charts").select("chart_id", "color_list")
    slots = explode_color_lists(color_lists, "color_list")
    return slots.withColumn("too_long", exceeds_byte_length("color", MAX_COLOR_BYTES))


def palette_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered slots of each stored palette."""
    color_sets, colors = (
        read_table(spark, folder, name) for name in ("color_sets", "colors")
    )
    slots = salted_lookup(
        catalog_slots(colors), color_sets, COLOR_SET_KEY, "inner", like=colors
    )
    return slots.select("color_set_id", "color_set_name", "slot", "color_id", "color")


def lists_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Match each distinct color list in use to a stored color set that could replace it."""
    settings = chart_settings(read_table(spark, folder, "charts"))
    valid = settings.filter(
        uses_list() & (col("n_slots") > 0) & ~invalid_option_conditions()["color_list"]
    )
    normalized = ascii_lower(array_join(list_tokens("color_list"), ","))
    palettes = valid.groupBy(
        normalized.alias("palette"), col("n_slots").alias("n_colors")
    ).agg(expr("count(*) AS n_charts"), expr("min(chart_id) AS first_chart_id"))
    color_sets = read_table(spark, folder, "color_sets")
    return match_stored_sets(palettes, color_sets, read_table(spark, folder, "colors"))


def palette_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the charts and squares that use each stored color, to find unused sets and slots."""
    settings = _resolved_settings(spark, folder).filter(
        ~uses_list() & isnotnull("palette_id")
    )
    charts = settings.selectExpr("chart_id", "rank_mode", "palette_id AS color_set_id")
    rows = read_rows(spark, folder)
    stats = salted_lookup(
        value_stats(filter_valid_items(rows)), charts, CHART_KEY, "inner", like=rows
    )
    n_slots = max_palette_size(
        with_set_lengths(settings, read_table(spark, folder, "colors"))
    )
    usage = (
        top_values_by_rank_mode(stats, n_slots)
        .groupBy("color_set_id", col("rank").alias("slot"))
        .agg(expr("count(*) AS n_charts"), expr("sum(n_rows) AS n_tiles"))
    )
    count_exprs = [
        f"IF(color IS NULL, 0, coalesce({c}, 0)) AS {c}"
        for c in ("n_charts", "n_tiles")
    ]
    slots = lookup(palette_from_catalog(spark, folder), usage, ["color_set_id", "slot"])
    return slots.selectExpr("color_id", "color_set_id", "slot", *count_exprs)


def palette_coverage(
    spark: SparkSession, folder: str, n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Measure each chart's "others" bucket per rank mode and the colors needed for 90% coverage."""
    coverage = audits.palette_coverage(
        filter_valid_items(read_rows(spark, folder)), n_slots, percent=90
    )
    return coverage.withColumnRenamed("colors_needed", "colors_for_90")


def ambiguous_colors(
    spark: SparkSession, folder: str, max_distance: int = 900
) -> DataFrame:
    """Find legend entry pairs with indistinguishable colors in charts that use a color list."""
    values = read_rows(spark, folder).select("chart_id", "value").distinct()
    settings = chart_settings(read_table(spark, folder, "charts")).filter(uses_list())
    charts = settings.join(
        count_rows_per_key(values, CHART_KEY).toDF("chart_id", "n_values"), "chart_id"
    )
    slots = explode_color_lists(
        charts.select("chart_id", "n_values", "color_list"), "color_list"
    )
    entries = union_all(
        slots.filter("slot <= n_values").selectExpr(
            "chart_id", "slot AS position", "color"
        ),
        charts.selectExpr(
            "chart_id", "n_slots + 1 AS position", "others_color AS color"
        ),
    )
    return audits.find_similar_colors(materialize(entries), max_distance)


def palette_families(
    spark: SparkSession, folder: str, min_overlap: Fraction = NEAR_COPY_OVERLAP
) -> DataFrame:
    """Group the stored palettes into families of duplicates and near-duplicates."""
    colors = read_table(spark, folder, "colors").filter("hex_value <> ''")
    members = colors.select("color_set_id", ascii_lower("hex_value").alias("color"))
    return families.find_palette_families(
        read_table(spark, folder, "color_sets"), members, min_overlap
    )


def _resolved_settings(spark: SparkSession, folder: str) -> DataFrame:
    settings = chart_settings(read_table(spark, folder, "charts"))
    return with_stored_sets(settings, read_table(spark, folder, "color_sets"))
