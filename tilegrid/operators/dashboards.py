"""Build dashboard pages that show multiple charts, each in a titled panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tilegrid.functions.geometry import div
from tilegrid.functions.markup import escape_text, fill, pack_squares
from tilegrid.operators import drawing
from tilegrid.operators.fragments import FRAGMENT_ORDER, Section, fragment_fields
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import is_large, lookup, union_all
from tilegrid.operators.ordering import with_running_totals
from tilegrid.sources.scratch import materialize

DASHBOARD_KEY = ("dashboard_id",)
PAGE_ORDER = ("chart_id", *FRAGMENT_ORDER)

# Squares are shuffled to their page in bundles, each covering an id range of this size.
IDS_PER_BUNDLE = 256

# HTML templates for the page, its chart panels, and the error shown when a chart cannot be rendered.
PAGE_OPEN = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"/><title>Dashboard {number}</title></head>'
    "<body>"
)
PAGE_CLOSE = "</body></html>"
PANEL_OPEN = '<section id="chart-{chart_id}"><h2>{title}</h2>'
PANEL_CLOSE = "</section>"
PANEL_ERROR = '<p class="chart-error">This chart cannot be drawn: {status}</p>'


def build_dashboard_fragments(charts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Wrap chart fragments in panel and page markup, then split each page into parts.

    Args:
        charts: Settings of the charts to show, with ``n_items``, ``status`` and ``last_part``.
        fragments: Fragments of the charts whose status is ``rendered``.
    """
    heading = fill(
        PANEL_OPEN, chart_id="chart_id", title=escape_text("chart_name", one_line=True)
    )
    fallback_message = when(
        col("status") == "no_data", col("no_data_message")
    ).otherwise(fill(PANEL_ERROR, status="status"))
    charts = charts.fillna({"last_part": 0})
    unrendered_charts = charts.filter("status <> 'rendered'")
    by_dashboard = charts.groupBy(*DASHBOARD_KEY)
    first_charts = by_dashboard.agg(expr("min(chart_id) AS chart_id"))
    last_charts = by_dashboard.agg(
        expr("max(struct(chart_id, last_part)) AS chart")
    ).select("chart.*")
    header_section = min(Section) - 1
    footer_section = max(Section) + 1
    is_square = col("section") == int(Section.TILE)
    panels = union_all(
        first_charts.select(
            *CHART_KEY,
            *fragment_fields(
                header_section - 1, fill(PAGE_OPEN, number="dashboard_id")
            ),
        ),
        charts.select(*CHART_KEY, *fragment_fields(header_section, heading)),
        unrendered_charts.select(
            *CHART_KEY, *fragment_fields(Section.NO_DATA, fallback_message)
        ),
        fragments.filter(~is_square),
        charts.select(
            *CHART_KEY, *fragment_fields(footer_section, lit(PANEL_CLOSE), "last_part")
        ),
        last_charts.select(
            *CHART_KEY,
            *fragment_fields(footer_section + 1, lit(PAGE_CLOSE), "last_part"),
        ),
    )
    placements = materialize(_assign_first_parts(charts))
    row_counts = charts.selectExpr("chart_id", "n_items AS n_rows")
    page_fragments = union_all(
        lookup(
            panels,
            placements.drop("last_part"),
            CHART_KEY,
            "inner",
            row_counts,
            is_large(placements),
        ),
        _bundle_squares_with_placement(fragments.filter(is_square), placements),
    )
    return page_fragments.withColumn("part", expr("first_part + part")).drop(
        "first_part"
    )


def _bundle_squares_with_placement(
    squares: DataFrame, placements: DataFrame
) -> DataFrame:
    """Aggregate squares into bundles and join each bundle to its chart's placement.

    The aggregation and the join share one shuffle, keyed by chart and part so that rows per key are
    bounded. This is the only step that shuffles or sorts one row per square.
    """
    partition_key = struct(*CHART_KEY, col("part").cast("bigint").alias("part"))
    parts = placements.withColumn("part", expr("explode(sequence(0, last_part))"))
    return (
        squares.withColumn("home", partition_key)
        .repartition("home")
        .groupBy(
            "home", "section", "sub", "_shift", div("seq", IDS_PER_BUNDLE).alias("run")
        )
        .agg(F.min("seq").alias("seq"), pack_squares())
        .join(
            parts.select(
                partition_key.alias("home"), *DASHBOARD_KEY, "first_part"
            ).hint("merge"),
            "home",
        )
        .select("*", "home.*")
        .drop("home", "run")
    )


def _assign_first_parts(charts: DataFrame) -> DataFrame:
    """Compute ``first_part``, the page part in which each chart starts.

    Small charts share a part until it is full. A multi-part chart reserves each of its parts in full.
    """
    part_size = drawing.ITEMS_PER_PART
    reserved_size = expr(
        f"IF(last_part > 0, (last_part + 1L) * {part_size}, n_items + 1)"
    )
    offsets = with_running_totals(
        charts.withColumn("room", reserved_size),
        {"end": "room"},
        CHART_KEY,
        DASHBOARD_KEY,
    )
    first_part = div(col("end") - col("room"), part_size)
    return offsets.select(
        *CHART_KEY, *DASHBOARD_KEY, first_part.alias("first_part"), "last_part"
    )
