"""Parse each chart's stored option strings into typed settings and palettes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, expr, isnull, lit, size, when

from tilegrid.functions.text import (
    blank_to_null,
    list_tokens,
    exceeds_byte_length,
    null_to_blank,
    parse_size,
)
from tilegrid.operators.joins import count_rows_per_key, salted_lookup, union_all
from tilegrid.operators.palettes import (
    COLOR_SET_KEY,
    catalog_slots,
    explode_color_lists,
)
from tilegrid.options import FALLBACK_OTHERS_LABEL, FIRST, FREQUENT, MAX_COLOR_BYTES

LIST = "list"
CATALOG = "catalog"

# The settings columns required to color and render a chart.
STYLE_COLUMNS = (
    "chart_id",
    "palette_mode",
    "palette_id",
    "n_slots",
    "rank_mode",
    "square_size",
    "per_column",
    "others_label",
    "others_color",
)


def chart_settings(
    charts: DataFrame, palette_mode: str | None = None, rank_mode: str | None = None
) -> DataFrame:
    """Parse each chart's options and apply defaults to blank ones. Invalid sizes become null.

    The palette columns describe the chart's inline list; :func:`with_stored_sets` overrides them
    for charts that use the catalog. If given, ``palette_mode`` and ``rank_mode`` override the
    corresponding setting of every chart.
    """
    return charts.select(
        "chart_id",
        "dashboard_id",
        "chart_name",
        _resolve_mode("palette_source", LIST, CATALOG, palette_mode).alias(
            "palette_mode"
        ),
        _resolve_mode("ranking", FIRST, FREQUENT, rank_mode).alias("rank_mode"),
        parse_size("square_size").alias("square_size"),
        parse_size("per_column").alias("per_column"),
        others_label().alias("others_label"),
        blank_to_null("others_color").alias("others_color"),
        null_to_blank("no_data_message").alias("no_data_message"),
        "color_list",
        "color_set_name",
        col("chart_id").alias("palette_id"),
        size(list_tokens("color_list")).alias("n_slots"),
    )


def others_label() -> Column:
    """Return the stored ``others_label``, or the fallback label if it is blank."""
    return coalesce(blank_to_null("others_label"), lit(FALLBACK_OTHERS_LABEL))


def has_valid_sizes() -> Column:
    """Return a condition that is true if both ``square_size`` and ``per_column`` are valid."""
    return expr("square_size IS NOT NULL AND per_column IS NOT NULL")


def uses_list() -> Column:
    return col("palette_mode") == LIST


def with_stored_sets(settings_df: DataFrame, color_sets_df: DataFrame) -> DataFrame:
    """Look up each catalog chart's ``palette_id`` and ``others_color`` by color set name.

    Both are null if no color set matches the name exactly.
    """
    named_sets_df = color_sets_df.filter("color_set_name <> ''").select(
        "color_set_name",
        "color_set_id",
        blank_to_null("others_color").alias("_set_color"),
    )
    joined_df = salted_lookup(settings_df, named_sets_df, ["color_set_name"])
    return _override_for_catalog_charts(
        joined_df, palette_id="color_set_id", others_color="_set_color"
    )


def with_set_lengths(settings_df: DataFrame, colors_df: DataFrame) -> DataFrame:
    """Set each catalog chart's ``n_slots`` to the size of its set from :func:`with_stored_sets`."""
    lengths_df = count_rows_per_key(
        colors_df.filter("color_set_id IS NOT NULL"), COLOR_SET_KEY
    )
    joined_df = salted_lookup(
        settings_df, lengths_df.toDF("palette_id", "_length"), ["palette_id"]
    )
    joined_df = joined_df.withColumn("_length", expr("int(coalesce(_length, 0))"))
    return _override_for_catalog_charts(joined_df, n_slots="_length")


def invalid_option_conditions() -> dict[str, Column]:
    """Map each option to a condition that is true if its value prevents rendering the chart.

    Apply the conditions after :func:`with_stored_sets`.
    """
    has_long_token = exists(
        list_tokens("color_list"), lambda c: exceeds_byte_length(c, MAX_COLOR_BYTES)
    )
    return {
        "square_size": isnull("square_size"),
        "per_column": isnull("per_column"),
        "color_list": uses_list() & has_long_token,
        "others_color": uses_list()
        & exceeds_byte_length("others_color", MAX_COLOR_BYTES),
        "color_set_name": isnull("palette_id"),
    }


def palette_slots(
    settings_df: DataFrame, colors_df: DataFrame | None = None
) -> DataFrame:
    """Return the slots of the charts' inline lists, and of catalog sets if ``colors_df`` is given.

    Palettes are keyed by ``palette_mode`` and ``palette_id``, so a color set appears only once
    even if several charts share it.
    """
    lists_df = settings_df.filter(uses_list()).select(
        "palette_mode", "palette_id", "color_list"
    )
    inline_slots_df = explode_color_lists(lists_df, "color_list")
    if colors_df is None:
        return inline_slots_df
    catalog_slots_df = catalog_slots(colors_df).selectExpr(
        f"'{CATALOG}' AS palette_mode", "color_set_id AS palette_id", "slot", "color"
    )
    return union_all(inline_slots_df, catalog_slots_df)


def _resolve_mode(
    option_col: str, mode_if_one: str, default_mode: str, override: str | None
) -> Column:
    if override:
        return lit(override)
    return when(col(option_col) == "1", mode_if_one).otherwise(default_mode)


def _override_for_catalog_charts(
    settings_df: DataFrame, **source_columns: str
) -> DataFrame:
    """Overwrite each target column with its source for catalog charts, then drop the sources."""
    overrides = {
        target: when(uses_list(), col(target)).otherwise(col(source))
        for target, source in source_columns.items()
    }
    return settings_df.withColumns(overrides).drop(*source_columns.values())
