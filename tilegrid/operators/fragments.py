"""Represent documents as DataFrames of markup fragments ordered by ``section``, ``seq`` and ``sub``.

Enabling ``escape`` prevents markup injection: text is escaped, only safe links and colors are kept,
CSS classes are derived from ranks, and each fragment stays on one line. Otherwise, data is written
verbatim and classes are derived from labels, which suits trusted data and hand-written style sheets.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tilegrid.functions import markup as html
from tilegrid.functions.colors import is_safe_color
from tilegrid.functions.geometry import Grid
from tilegrid.functions.markup import FRAGMENT_ORDER
from tilegrid.functions.text import (
    ColumnOrName,
    blank_to_null,
    null_to_blank,
    null_safe_key,
    to_column,
)
from tilegrid.operators.drawing import Drawing
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import lookup, union_all
from tilegrid.options import DEFAULT_CHART_ID, DEFAULT_OTHERS_COLOR, ChartOptions


class Section(IntEnum):
    """Document sections, in output order."""

    NO_DATA = 0
    OPEN = 1
    STYLE = 2
    DEFS_END = 3
    TILE = 4
    CLOSE = 5
    LEGEND_OPEN = 6
    LEGEND = 7
    LEGEND_CLOSE = 8


_TEMPLATE_OF_KIND = {
    "tile": html.TILE,
    "tick": html.TICK,
    "style": html.STYLE_RULE,
    "legend": html.LEGEND_ENTRY,
    "open": html.CANVAS_OPEN,
    "defs_end": html.DEFS_CLOSE,
    "close": html.CANVAS_CLOSE,
    "legend_open": html.LEGEND_OPEN,
    "legend_close": html.LEGEND_CLOSE,
}


def fragment_fields(
    section: int,
    markup: Column,
    part: ColumnOrName | int = 0,
    seq: ColumnOrName | int = 0,
    sub: ColumnOrName | int = 0,
) -> list[Column]:
    """Return a fragment's columns: the document ``part``, the sort keys and the markup."""
    return [
        to_column(part).cast("bigint").alias("part"),
        lit(int(section)).alias("section"),
        to_column(seq).cast("bigint").alias("seq"),
        to_column(sub).alias("sub"),
        markup.alias("markup"),
    ]


def css_class(
    escape: bool, rank: ColumnOrName = "rank", label: ColumnOrName = "label"
) -> Column:
    """Derive a tile or legend entry's CSS class from ``rank`` if escaping, otherwise from ``label``."""
    return html.unique_css_class(rank) if escape else html.label_css_class(label)


def has_link(escape: bool) -> Column:
    """Return whether a tile's ``url`` is rendered as a link."""
    return html.is_safe_link("url") if escape else isnotnull("url")


def tile_markup(grid: Grid, escape: bool) -> Column:
    """Render a square and its link. The tooltip shows the original value, even for "others" tiles."""
    return html.tile(_tile_fields(grid, escape))


def legend_markup(escape: bool) -> Column:
    """Render the swatch and caption of a legend entry."""
    caption = _text("label", escape, one_line=True)
    return html.fill(
        html.LEGEND_ENTRY, size="square_size", color=_color(escape), caption=caption
    )


def chart_fragments(
    drawing: Drawing, escape: bool = True, substitute: bool = True
) -> DataFrame:
    """Build all ``markup`` fragments of a drawing, with their document keys, ``part`` and sort keys.

    Tile rendering is deferred to :func:`~tilegrid.functions.markup.render_tile_markup`, which the
    writers apply.

    Args:
        substitute: Whether a style rule's color also replaces the color placeholder in its label.
    """
    canvas_open = html.fill(html.CANVAS_OPEN, width="width", height="height")
    wrapper_fragments = array(
        _fragment(Section.OPEN, canvas_open),
        _fragment(Section.DEFS_END, lit(html.DEFS_CLOSE)),
        _fragment(Section.CLOSE, lit(html.CANVAS_CLOSE), "last_part"),
        _fragment(Section.LEGEND_OPEN, lit(html.LEGEND_OPEN), "last_part"),
        _fragment(Section.LEGEND_CLOSE, lit(html.LEGEND_CLOSE), "last_part"),
    )
    style_rule = (
        html.substituted_style_rule if substitute and not escape else html.style_rule
    )
    entry_fragments = array(
        _fragment(
            Section.STYLE, style_rule(css_class(escape), _color(escape)), 0, "position"
        ),
        _fragment(Section.LEGEND, legend_markup(escape), "last_part", "position"),
    )
    parts = drawing.canvases.withColumn("part", expr("explode(sequence(0, last_part))"))
    null_markup = lit(None).cast("string")
    return union_all(
        drawing.canvases.select(*drawing.keys, inline(wrapper_fragments)),
        drawing.legend.select(*drawing.keys, inline(entry_fragments)),
        parts.select(
            *drawing.keys,
            *fragment_fields(Section.DEFS_END, null_markup, "part", sub=-1),
            _paint(escape).alias("_paint"),
        ),
        drawing.squares.select(
            *drawing.keys,
            *fragment_fields(Section.TILE, null_markup, "part", "id"),
            expr("id - cell AS _shift"),
            when(isnotnull("rank"), css_class(escape, label="value")).alias("_class"),
            _text("value", escape, one_line=True).alias("_title"),
            when(has_link(escape), _text("url", escape, one_line=True)).alias("_url"),
        ),
    )


def refused_colors(drawing: Drawing, escape: bool = True) -> DataFrame:
    """Return the legend entries that fall back to black because their ``color`` is unsafe."""
    unsafe_entries = drawing.legend.filter(lit(escape) & ~is_safe_color(trim("color")))
    return unsafe_entries.select(*drawing.keys, "position", "label", "color")


def find_empty_charts(charts: DataFrame, df: DataFrame) -> DataFrame:
    """Return the charts that have no rows in ``df``."""
    return lookup(charts, df.select(*CHART_KEY).distinct(), CHART_KEY, "anti")


def no_data_fragments(charts: DataFrame, message: ColumnOrName) -> DataFrame:
    """Build one no-data fragment per chart, which replaces its entire document."""
    return charts.select(
        *CHART_KEY, *fragment_fields(Section.NO_DATA, null_to_blank(message))
    )


def single_chart_fragments(
    drawing: Drawing, options: ChartOptions, chart_id: str = DEFAULT_CHART_ID
) -> DataFrame:
    """Return the fragments of a single-chart drawing, or the no-data message if it has no tiles."""
    if not drawing.canvases.isEmpty():
        return chart_fragments(drawing, options.escape)
    chart = drawing.tiles.sparkSession.range(1).select(lit(chart_id).alias("chart_id"))
    return no_data_fragments(chart, lit(options.no_data_message))


def concat_fragments(
    fragments: DataFrame, keys: Sequence[str] = CHART_KEY
) -> DataFrame:
    """Concatenate each document's fragments into ``html``, one per line, and count its ``n_items``.

    Each string is built in a single task and cannot exceed 2 GB. For charts with millions of tiles,
    use :func:`~tilegrid.sources.documents.write_documents`.
    """
    html_expr = f"listagg(markup, '\\n') WITHIN GROUP (ORDER BY {', '.join(FRAGMENT_ORDER)}) AS html"
    n_items_expr = f"count_if(section = {Section.TILE:d} AND sub = 0) AS n_items"
    by_document = html.render_tile_markup(fragments.repartition(*keys), keys).groupBy(
        *keys
    )
    return by_document.agg(expr(n_items_expr), expr(html_expr))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``kind``, ``x``, ``y``, ``title`` and ``width`` from the lines of escaped documents.

    Escaped data has no angle brackets or line breaks, so it cannot be mistaken for a tag or a line.
    """
    markup = col("markup")
    kind_cases = [
        when(markup.startswith(template.partition("{")[0]), kind)
        for kind, template in _TEMPLATE_OF_KIND.items()
    ]

    def parse_int_attribute(attribute: str, *kinds: str) -> Column:
        digits = substring_index(substring_index(markup, f' {attribute}="', -1), '"', 1)
        return when(col("kind").isin(*kinds), digits.try_cast("bigint"))

    title = substring_index(substring_index(markup, "</title>", 1), ">", -1)
    parsed_cols = {
        "x": parse_int_attribute("x", "tile", "tick"),
        "y": parse_int_attribute("y", "tile", "tick"),
        "title": when(col("kind") == "tile", title),
        "width": parse_int_attribute("width", "open"),
    }
    return (
        lines.withColumn("kind", coalesce(*kind_cases, lit("no_data")))
        .withColumns(parsed_cols)
        .withColumn("title", html.unescape_text(blank_to_null("title")))
    )


def _paint(escape: bool) -> Column:
    """Build the struct of canvas settings used to render squares. The "others" class comes first."""
    titles = transform(
        "entries", lambda e: null_safe_key(_text(e["value"], escape, one_line=True))
    )
    classes = transform("entries", lambda e: css_class(escape, e["rank"], e["value"]))
    classes = concat(array(css_class(escape, lit(None), "others_label")), classes)
    return struct(
        *CHART_KEY,
        "square_size",
        "per_column",
        titles.alias("titles"),
        classes.alias("classes"),
    )


def _tile_fields(grid: Grid, escape: bool) -> Column:
    return struct(
        _text("value", escape, one_line=False).alias("title"),
        when(has_link(escape), _text("url", escape, one_line=False)).alias("url"),
        grid.x_text("id").alias("x"),
        grid.y("id").alias("y"),
        grid.square_size.alias("size"),
        css_class(escape).alias("css_class"),
    )


def _text(column: ColumnOrName, escape: bool, one_line: bool) -> Column:
    return html.escape_text(column, one_line) if escape else to_column(column)


def _color(escape: bool) -> Column:
    if not escape:
        return col("color")
    return when(is_safe_color(trim("color")), trim("color")).otherwise(
        DEFAULT_OTHERS_COLOR
    )


def _fragment(
    section: Section,
    markup: Column,
    part: ColumnOrName | int = 0,
    seq: ColumnOrName | int = 0,
) -> Column:
    return struct(*fragment_fields(section, markup, part, seq))
