"""Build the canvas, legend and tile DataFrames for any number of charts from their items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tilegrid.functions.geometry import Grid, get_block_index, div
from tilegrid.functions.text import null_safe_key
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import (
    is_large,
    count_rows_per_key,
    lookup,
    salted_lookup,
    sparse_lookup,
)
from tilegrid.operators.legends import (
    ENTRY_COLUMNS,
    legend_entries,
    stats_with_totals,
    stats_with_styles,
)
from tilegrid.operators.ordering import materialize_if_large, with_running_totals
from tilegrid.operators.palettes import Palette, max_palette_size
from tilegrid.operators.ranking import bucket_others, rank_by_mode, value_stats
from tilegrid.options import ChartOptions
from tilegrid.sources.scratch import materialize

# Target number of items per document part (about 10 MB). A part always has fewer than twice this.
ITEMS_PER_PART = 50_000

# Colored values up to this rank are inlined in the canvas row. The rest are joined to the items.
MAX_INLINE_RANK = 64

_TILE_STYLE = ("rank_mode", "square_size", "per_column", "others_label", "others_color")


@dataclass(frozen=True)
class Drawing:
    """The DataFrames needed to render a set of chart documents, including the chart sizes.

    Attributes:
        canvases: One row per document, with ``n_items``, ``width``, ``height``, ``last_part``, and
            its top-ranked colored values inlined as ``entries``.
        legend: Legend entries, as returned by :func:`~tilegrid.operators.legends.legend_entries`.
        tiles: One row per item, with its ``label``, ``color``, ``fill``, ``is_other``, legend
            ``rank``, grid ``cell`` and document ``part``.
        squares: The items before the join to ``canvases``, each with its ``cell``, its ``part``,
            and its ``rank`` if that is not inlined. Items with no matching canvas are not drawn.
        keys: The columns that uniquely identify a document.
    """

    canvases: DataFrame
    legend: DataFrame
    tiles: DataFrame
    squares: DataFrame
    keys: tuple[str, ...] = CHART_KEY

    @property
    def values(self) -> DataFrame:
        """The ``rank`` and ``color`` of all values. Drawing ranks only those with a palette slot."""
        return rank_by_mode(
            materialize_if_large(
                value_stats(self.tiles, [*CHART_KEY, "rank_mode", "color"])
            )
        )

    def placed_tiles(self) -> DataFrame:
        """Return the tiles with ``x``, ``y`` and ``tick`` columns added."""
        grid = Grid.per_chart()
        return self.tiles.withColumns(grid.corner("cell") | {"tick": grid.tick("id")})


def draw(
    items: DataFrame, options: ChartOptions, palette: Palette | None = None
) -> Drawing:
    """Draw every chart in ``items`` with the same options.

    Args:
        palette: The palette named in ``options``, if already resolved from a catalog.
    """
    palette = palette or Palette.named_by(items.sparkSession, options)
    style_cols = {
        "rank_mode": lit(options.mode),
        "square_size": lit(options.square_size),
        "per_column": lit(options.per_column),
        "others_label": lit(options.others_label),
        "others_color": lit(palette.others_color),
    }
    stats = stats_with_totals(items).withColumns(
        style_cols | {"n_slots": lit(palette.n_slots)}
    )
    legend = materialize(legend_entries(stats, palette.slots, palette.n_slots))
    return _assemble_drawing(items.withColumns(style_cols), legend)


def draw_styled(items: DataFrame, styles: DataFrame, slots: DataFrame) -> Drawing:
    """Draw each chart in ``styles`` with its own style.

    Args:
        styles: One row per chart, with its style columns.
        slots: The slots of the palettes referenced by ``styles``.
    """
    legend = materialize(
        legend_entries(
            stats_with_styles(items, styles), slots, max_palette_size(styles)
        )
    )
    return _assemble_drawing(items, legend)


def inline_legend_entry(value: str) -> Column:
    """Return a ``(rank, value, color)`` canvas entry, or null if rank exceeds ``MAX_INLINE_RANK``."""
    entry = struct("rank", col(value).alias("value"), "color")
    return when(col("rank") <= MAX_INLINE_RANK, entry)


def _assemble_drawing(items: DataFrame, legend: DataFrame) -> Drawing:
    """Build a drawing from the items and their legend.

    Items are joined only to the colored values, so the palette size bounds each chart's lookup.
    """
    shuffle = is_large(legend)
    legend, squares = _assign_parts(items, legend, _with_overflow_colors(items, legend))
    squares = squares.withColumn("cell", col("id"))
    canvases = materialize(_build_canvases(legend))
    tiles = _with_canvas(squares, canvases, shuffle)
    tiles = bucket_others(tiles, isnull("color"), "others_label")
    tiles = tiles.withColumn("fill", coalesce("color", "others_color"))
    return Drawing(canvases, legend, tiles, squares)


def _with_canvas(squares: DataFrame, canvases: DataFrame, shuffle: bool) -> DataFrame:
    """Add the chart's style columns and inlined ``rank`` and ``color`` in a single join."""
    inline_cols = {
        "_values": transform("entries", lambda entry: null_safe_key(entry["value"])),
        "_ranks": col("entries.rank"),
        "_colors": col("entries.color"),
    }
    charts = canvases.withColumns(inline_cols).select(
        *CHART_KEY, *_TILE_STYLE, *inline_cols
    )
    row_counts = canvases.selectExpr(*CHART_KEY, "n_items AS n_rows")
    tiles = lookup(
        squares.drop(*_TILE_STYLE), charts, CHART_KEY, "inner", row_counts, shuffle
    )
    entry_index = array_position("_values", null_safe_key("value")).cast("int") - 1
    resolved_cols = {
        name: coalesce(name, get(f"_{name}s", entry_index))
        for name in ("rank", "color")
    }
    return tiles.withColumns(resolved_cols).drop(*inline_cols)


def _with_overflow_colors(items: DataFrame, legend: DataFrame) -> DataFrame:
    """Add ``rank`` and ``color`` for values ranked beyond ``MAX_INLINE_RANK``, null otherwise."""
    overflow = legend.filter(col("rank") > MAX_INLINE_RANK)
    if overflow.isEmpty():
        return items.withColumns(
            {"rank": expr("int(NULL)"), "color": expr("string(NULL)")}
        )
    overflow = materialize(
        overflow.selectExpr(*CHART_KEY, "label AS value", "rank", "color")
    )
    return sparse_lookup(items, overflow, [*CHART_KEY, "value"])


def _build_canvases(legend: DataFrame) -> DataFrame:
    chart_struct = when(
        col("is_other"), struct(*legend.drop(*CHART_KEY, *ENTRY_COLUMNS).columns)
    )
    grid = Grid.per_chart()
    return (
        legend.filter(f"is_other OR rank <= {MAX_INLINE_RANK}")
        .select(
            *CHART_KEY,
            chart_struct.alias("chart"),
            inline_legend_entry("label").alias("entry"),
        )
        .repartition(*CHART_KEY)
        .groupBy(*CHART_KEY)
        .agg(
            expr("any_value(chart, true) AS chart"),
            expr("sort_array(collect_list(entry)) AS entries"),
        )
        .select(*CHART_KEY, "chart.*", "entries")
        .withColumns({"width": grid.width("n_items"), "height": grid.height()})
    )


def _assign_parts(
    items: DataFrame, legend: DataFrame, tiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``last_part`` to the legend and ``part`` to the tiles.

    Items are counted per block of ids, and each block is assigned a part from the running total of
    items in the preceding blocks. Gaps in the ids therefore do not create extra parts.
    """
    large_charts = legend.filter(col("n_items") > ITEMS_PER_PART)
    if large_charts.isEmpty():
        return legend.withColumn("last_part", lit(0)), tiles.withColumn("part", lit(0))
    block_col = {"block": get_block_index("id", ITEMS_PER_PART)}
    block_keys = ["chart_id", "block"]
    block_counts = count_rows_per_key(items.withColumns(block_col), block_keys)
    block_counts = materialize(
        salted_lookup(block_counts, large_charts, CHART_KEY, "semi", like=items)
    )
    parts = with_running_totals(block_counts, {"end": "n_rows"}, ["block"], CHART_KEY)
    part_index = div(col("end") - col("n_rows"), ITEMS_PER_PART).alias("part")
    parts = materialize(parts.select(*block_keys, part_index).filter("part > 0"))
    last_parts = parts.groupBy(*CHART_KEY).agg(F.max("part").alias("last_part"))
    return (
        salted_lookup(legend, last_parts, CHART_KEY).fillna({"last_part": 0}),
        lookup(tiles.withColumns(block_col), parts, block_keys)
        .drop("block")
        .fillna({"part": 0}),
    )
