"""Queries that render charts as HTML and SVG fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from tilegrid.functions.colors import is_safe_color
from tilegrid.functions.geometry import Grid
from tilegrid.functions.markup import (
    escape_text,
    render_tile_markup,
    style_rule,
    substituted_style_rule,
)
from tilegrid.functions.text import exceeds_byte_length, null_to_blank
from tilegrid.operators import fragments
from tilegrid.operators.drawing import draw
from tilegrid.operators.items import filter_valid_items
from tilegrid.operators.legends import legend_entries, stats_with_styles
from tilegrid.operators.palettes import max_palette_size
from tilegrid.operators.ranking import bucket_others, with_top_rank
from tilegrid.operators.settings import (
    LIST,
    STYLE_COLUMNS,
    chart_settings,
    palette_slots,
)
from tilegrid.options import (
    DEFAULT_OTHERS_COLOR,
    DEFAULT_OTHERS_LABEL,
    DEFAULT_SLOTS,
    FREQUENT,
    MAX_TEXT_BYTES,
    ChartOptions,
)
from tilegrid.sources.scratch import materialize
from tilegrid.sources.tables import read_rows, read_table

PLAIN_THREE_COLORS = ChartOptions(colors="red,green,blue", escape=False)


def chart_fragments(
    spark: SparkSession, folder: str, options: ChartOptions = PLAIN_THREE_COLORS
) -> DataFrame:
    """Render each chart's document as fragments with sort keys ``section``, ``seq`` and ``sub``."""
    drawing = draw(
        materialize(filter_valid_items(read_rows(spark, folder, "url"))), options
    )
    return render_tile_markup(fragments.chart_fragments(drawing, options.escape)).drop(
        "part"
    )


def empty_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the no-data message for each chart that has no rows."""
    charts = fragments.find_empty_charts(
        read_table(spark, folder, "charts"), read_rows(spark, folder)
    )
    return fragments.no_data_fragments(charts, "no_data_message").select(
        "chart_id", "markup"
    )


def tile_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Render each square as unescaped SVG and flag markup over the text column byte limit."""
    markup = fragments.tile_markup(Grid(), escape=False)
    tiles = _build_tiles(spark, folder).select("chart_id", "id", markup.alias("markup"))
    return tiles.withColumn("too_long", exceeds_byte_length("markup", MAX_TEXT_BYTES))


def tile_markup_escaped(spark: SparkSession, folder: str) -> DataFrame:
    """Render each square as SVG, sanitizing values and links to prevent markup injection."""
    return _build_tiles(spark, folder).select(
        "chart_id",
        "id",
        fragments.has_link(escape=True).alias("has_link"),
        fragments.tile_markup(Grid(), escape=True).alias("markup"),
    )


def style_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Render each legend entry's unescaped CSS fill rule, deriving the class from its label."""
    entries = _build_list_legends(spark, folder)
    entries = entries.withColumn("css_class", fragments.css_class(escape=False))
    markup = substituted_style_rule("css_class", "color")
    return entries.select("chart_id", "position", "css_class", markup.alias("markup"))


def legend_markup(spark: SparkSession, folder: str) -> DataFrame:
    """Render unescaped legend swatches and captions for charts with a valid square size."""
    entries = _build_list_legends(spark, folder).filter("square_size IS NOT NULL")
    markup = fragments.legend_markup(escape=False)
    return entries.select("chart_id", "position", markup.alias("markup"))


def legend_styles_escaped(spark: SparkSession, folder: str) -> DataFrame:
    """Build each entry's valid CSS class, escaped caption and, if its color is safe, fill rule."""
    entries = _build_list_legends(spark, folder).fillna({"color": DEFAULT_OTHERS_COLOR})
    return entries.withColumn("css_class", fragments.css_class(escape=True)).select(
        "chart_id",
        expr("int(coalesce(rank, 0)) AS rank"),
        "css_class",
        escape_text(null_to_blank("label")).alias("caption"),
        when(is_safe_color("color"), style_rule("css_class", "color")).alias("markup"),
    )


def _build_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows with a positive id, bucketing all but each chart's top values as "others"."""
    ranked = with_top_rank(
        read_rows(spark, folder, "url").filter("id > 0"), DEFAULT_SLOTS
    )
    return bucket_others(ranked, isnull("rank"), lit(DEFAULT_OTHERS_LABEL))


def _build_list_legends(spark: SparkSession, folder: str) -> DataFrame:
    """Build each chart's legend by assigning its color list to its most frequent values."""
    settings = chart_settings(read_table(spark, folder, "charts"), LIST, FREQUENT)
    stats = stats_with_styles(read_rows(spark, folder), settings.select(*STYLE_COLUMNS))
    return legend_entries(stats, palette_slots(settings), max_palette_size(settings))
