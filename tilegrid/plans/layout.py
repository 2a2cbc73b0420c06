"""Queries that lay out chart rows on grids, rearrange them, and validate the layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilegrid.functions.geometry import Grid
from tilegrid.operators import layout, reshaping
from tilegrid.operators.items import SQUARE_KEY, filter_valid_items
from tilegrid.operators.settings import chart_settings
from tilegrid.options import DEFAULT_PER_COLUMN, DEFAULT_SLOTS
from tilegrid.sources.tables import read_rows, read_table


def grid_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cell and pixel bounds of each row with a positive id, using per-chart sizes."""
    return layout.grid_layout(*_read_squares_and_settings(spark, folder))


def axis_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the numbered tick above every complete fifth column of each chart."""
    return layout.axis_ticks(*_read_squares_and_settings(spark, folder))


def canvas_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each chart's canvas width and height from its row count."""
    canvases = layout.canvas_sizes(*_read_squares_and_settings(spark, folder))
    return canvases.selectExpr("chart_id", "n_rows AS n_items", "width", "height")


def clipped_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Count off-canvas squares and rows without a grid position for each affected chart."""
    return layout.clipped_tiles(*_read_squares_and_settings(spark, folder))


def grid_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each chart's id sequence and the cell where each gap starts."""
    grid = Grid()
    cell_cols = {
        "grid_col": grid.column("first_missing"),
        "grid_row": grid.row("first_missing"),
    }
    return layout.missing_id_runs(read_rows(spark, folder)).withColumns(cell_cols)


def renumber_and_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each chart's distinct rows renumbered 1..N and placed, which closes gaps and overlaps."""
    rows = reshaping.renumber(read_rows(spark, folder, "url"))
    rows = rows.selectExpr("chart_id", "new_id", "id AS old_id", "value", "url")
    return rows.withColumns(Grid().corner("new_id"))


def sorted_blocks_chart(
    spark: SparkSession, folder: str, n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Sort each chart into one contiguous block per value, most frequent first."""
    rows = reshaping.sort_into_blocks(read_rows(spark, folder)).selectExpr(
        "chart_id",
        "new_id",
        "id AS old_id",
        "value",
        "rank",
        f"rank > {n_slots} AS is_other",
    )
    return rows.withColumns(Grid().corner("new_id"))


def percent_chart(spark: SparkSession, folder: str, n_slots: int = 7) -> DataFrame:
    """Scale each chart to a 10x10 grid in which each square represents one percent."""
    squares = reshaping.apportion_squares(
        read_rows(spark, folder), n_slots, n_squares=100
    )
    return squares.withColumns(Grid(per_column=10).corner("id"))


def zoom_overview(spark: SparkSession, folder: str, n_levels: int = 3) -> DataFrame:
    """Build each chart's zoom levels, where a square aggregates one column of the level below."""
    sizes = [DEFAULT_PER_COLUMN**zoom for zoom in range(1, n_levels + 1)]
    return reshaping.zoom_cells(read_rows(spark, folder), sizes)


def sampled_preview(
    spark: SparkSession, folder: str, sample_size: int = 300
) -> DataFrame:
    """Build a preview of each chart from a deterministic uniform sample of its items."""
    sample = reshaping.sample_items(
        filter_valid_items(read_rows(spark, folder)), sample_size
    )
    sample = sample.select("chart_id", "preview_id", "id", "value")
    return sample.withColumns(Grid().corner("preview_id"))


def _read_squares_and_settings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    squares = read_table(spark, folder, "chart_rows").select(*SQUARE_KEY)
    return squares, chart_settings(read_table(spark, folder, "charts"))
