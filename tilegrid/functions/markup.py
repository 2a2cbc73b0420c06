"""HTML and SVG chart templates, and column expressions for rendering and escaping markup."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from tilegrid.functions.geometry import TICK_Y, Grid
from tilegrid.functions.text import (
    ColumnOrName,
    null_to_blank,
    null_safe_key,
    to_column,
)

FRAGMENT_ORDER = ("section", "seq", "sub")

# Chart markup templates, in document order.
CANVAS_OPEN = (
    '<div style="display: inline-block; vertical-align: baseline; width: 100%; overflow-x: auto;">'
    '<svg width="{width}" height="{height}"><defs>'
)
STYLE_RULE = (
    '<style type="text/css"><![CDATA[ .{css_class} {{ fill: {color}; }} ]]></style>'
)
DEFS_CLOSE = "</defs>"
TILE = (
    "<g><title>{title}</title>{link_open}"
    '<rect x="{x}" y="{y}" width="{size}" height="{size}" class="{css_class}" '
    'style="cursor:pointer;"/>{link_close}</g>'
)
LINK_OPEN = '<a xlink:href="{url}" target="_blank">'
LINK_CLOSE = "</a>"
TICK = '<text x="{x}" y="{y}" fill="#808080">{number}</text>'
CANVAS_CLOSE = "</svg></div>"
LEGEND_OPEN = '<div style="display: inline-block; vertical-align: baseline;">'
LEGEND_ENTRY = (
    '<div style="display: inline-block; margin: 5px;">'
    '<div style=" width: {size}px; height: {size}px; background-color: {color}; margin: 5px; '
    'display: inline-block; vertical-align: middle;"></div>'
    '<p style="display: inline-block; margin: 5px; vertical-align: middle;">{caption}</p></div>'
)
LEGEND_CLOSE = "</div>"

# Plain style rules replace this placeholder with their color, even inside a label.
COLOR_TOKEN = "#COLOR#"

# HTML entities. The ampersand must be replaced first to avoid double-escaping the others.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
LINE_BREAKS = {"\n": "&#10;", "\r": "&#13;"}

# Fields of a packed square: id, CSS class, title and URL.
_PACKED_SQUARE_SCHEMA = "STRUCT<i: BIGINT, c: STRING, t: STRING, u: STRING>"
_STRICT_PARSE_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def fill(template: str, **fields: ColumnOrName | int) -> Column:
    """Substitute columns for a template's ``{fields}``. Nulls render as empty strings."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field_name:
            parts.append(to_column(fields[field_name]))
    return concat_ws("", *parts)


def tile(fields: Column) -> Column:
    """Render a square from a struct of output-ready values.

    The struct's fields are ``title``, ``url``, ``x``, ``y``, ``size`` and ``css_class``.
    """
    has_link = fields["url"].isNotNull()
    return fill(
        TILE,
        link_open=when(has_link, fill(LINK_OPEN, url=fields["url"])),
        link_close=when(has_link, LINK_CLOSE),
        **{name: fields[name] for name in ("title", "x", "y", "size", "css_class")},
    )


def pack_squares() -> Column:
    """Aggregate unrendered squares into one JSON string for :func:`render_tile_markup`.

    This is much more compact than one row per square. No other fragment may sort between squares
    that are packed together.
    """
    square = struct("seq", "_class", "_title", "_url").cast(_PACKED_SQUARE_SCHEMA)
    return to_json(sort_array(collect_list(square))).alias("_bundle")


def render_tile_markup(
    fragments: DataFrame,
    partition_by: Sequence[str] = ("chart_id", "part"),
    order_by: Sequence[str] = FRAGMENT_ORDER,
) -> DataFrame:
    """Render ``markup`` for squares and ticks from fragments that hold only an item's text.

    Sizes and CSS classes are forward-filled from the chart's ``_paint`` row, which sorts just
    before its squares in each window partition. This reuses the shuffle that assembles a document
    and avoids joins to its style and legend. Squares without a ``_paint`` row are dropped. Squares
    must be either all packed or all unpacked.
    """
    if "_paint" not in fragments.columns:
        return fragments
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    style = col("_paint")
    is_square = isnotnull("_shift")
    grid = Grid(style["square_size"], style["per_column"])
    position = col("seq") - col("_shift")
    class_index = array_position(style["titles"], null_safe_key("_title")).cast("int")
    square = struct(
        col("_title").alias("title"),
        col("_url").alias("url"),
        grid.x_text(position).alias("x"),
        grid.y(position).alias("y"),
        grid.square_size.alias("size"),
        coalesce("_class", get(style["classes"], class_index)).alias("css_class"),
    )
    tick = fill(TICK, x=grid.x_text(position), y=TICK_Y, number=grid.tick("seq"))
    sub_indices = when(is_square & grid.has_tick("seq"), expr("array(0, 1)")).otherwise(
        array("sub")
    )
    markup = when(~is_square, col("markup")).when(col("sub") == 1, tick)
    styled = fragments.withColumn(
        "_paint", last("_paint", ignorenulls=True).over(window)
    ).filter(
        "IF(_shift IS NULL, sub >= 0, _paint IS NOT NULL AND _paint.chart_id <=> chart_id)"
    )
    return (
        _unpack_squares(styled)
        .withColumn("sub", explode(sub_indices))
        .withColumn("markup", markup.otherwise(tile(square)))
        .drop("_paint", "_shift", "_class", "_title", "_url")
    )


def escape_text(text: ColumnOrName, one_line: bool = False) -> Column:
    """Escape text for use in HTML element content or a quoted attribute.

    Args:
        one_line: Whether to also escape line breaks.
    """
    return _replace_each(text, ENTITIES | LINE_BREAKS if one_line else ENTITIES)


def unescape_text(markup: ColumnOrName) -> Column:
    """Decode the entities produced by :func:`escape_text`."""
    entities = ENTITIES | LINE_BREAKS
    return _replace_each(
        markup, {entity: char for char, entity in reversed(entities.items())}
    )


def is_safe_link(url: ColumnOrName) -> Column:
    """Return whether a URL is http, https or relative, so it cannot run a script. False for null."""
    return coalesce(
        to_column(url).rlike(r"(?i)^(?:https?://|[^:/?#]*+(?!:))"), lit(False)
    )


def label_css_class(label: ColumnOrName, chart_id: ColumnOrName = "chart_id") -> Column:
    """Build a readable CSS class from a label. Valid only if the label is a CSS identifier."""
    return fill("{label}_{chart}", label=label, chart=chart_id)


def unique_css_class(rank: ColumnOrName, chart_id: ColumnOrName = "chart_id") -> Column:
    """Build a valid CSS class unique to a chart and legend entry. A null rank means "others"."""
    chart_hex = F.hex(to_column(chart_id).cast("string"))
    return fill("c{rank}_{chart}", rank=coalesce(rank, lit(0)), chart=chart_hex)


def style_rule(css_class: ColumnOrName, color: ColumnOrName) -> Column:
    """Render the style rule that sets the fill color of a CSS class."""
    return fill(STYLE_RULE, css_class=css_class, color=color)


def substituted_style_rule(css_class: ColumnOrName, color: ColumnOrName) -> Column:
    """Render a style rule, replacing each color placeholder in the class name with ``color``."""
    return style_rule(replace(css_class, lit(COLOR_TOKEN), null_to_blank(color)), color)


def _unpack_squares(fragments: DataFrame) -> DataFrame:
    """Explode the output of :func:`pack_squares` into one row per square, preserving order."""
    if "_bundle" not in fragments.columns:
        return fragments
    squares = from_json(
        "_bundle", f"ARRAY<{_PACKED_SQUARE_SCHEMA}>", _STRICT_PARSE_OPTIONS
    )
    square = col("_square")
    text_columns = {"_class": square["c"], "_title": square["t"], "_url": square["u"]}
    return (
        fragments.withColumn("_square", explode_outer(squares))
        .withColumns({"seq": coalesce(square["i"], "seq"), **text_columns})
        .drop("_bundle", "_square")
    )


def _replace_each(text: ColumnOrName, replacements: dict[str, str]) -> Column:
    """Apply the replacements in order. Most values need none, so one regex check runs first."""
    text = replaced = to_column(text)
    for old, new in replacements.items():
        replaced = replace(replaced, lit(old), lit(new))
    first_chars = "".join(sorted({old[0] for old in replacements}))
    return when(text.rlike(f"[{first_chars}]"), replaced).otherwise(text)
