"""High-level API for rendering charts from a DataFrame.

The first three columns of ``source`` are read by position as the id, value and link of each square.
``by`` names an additional grouping column, with one chart per distinct value. Without it, all rows
form a single chart identified by ``chart_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tilegrid.operators.drawing import Drawing, draw
from tilegrid.operators.fragments import (
    chart_fragments,
    find_empty_charts,
    concat_fragments,
    no_data_fragments,
    single_chart_fragments,
)
from tilegrid.operators.items import bind_items, chart_keys, require_valid_items
from tilegrid.operators.joins import union_all
from tilegrid.operators.palettes import Palette
from tilegrid.options import DEFAULT_CHART_ID, DEFAULT_OPTIONS, ChartOptions
from tilegrid.sources.documents import write_documents
from tilegrid.sources.scratch import materialize
from tilegrid.sources.store import Store


def draw_charts(
    source: DataFrame,
    options: ChartOptions = DEFAULT_OPTIONS,
    *,
    by: str | None = None,
    chart_id: str = DEFAULT_CHART_ID,
    catalog: str | None = None,
    validate: bool = True,
) -> Drawing:
    """Compute the canvas, legend and tiles of each chart. ``source`` is read only once.

    Args:
        catalog: Path to the catalog used to look up ``options.palette_name``.
        validate: Whether to check that ids are positive and unique, which costs an extra pass.

    Raises:
        ValueError: If the palette is unknown, or the source has invalid ids or the wrong number of
            columns.
    """
    palette = Palette.named_by(source.sparkSession, options, catalog)
    items = bind_items(source, by)
    items = materialize(items if by else items.withColumn("chart_id", lit(chart_id)))
    if validate:
        require_valid_items(items)
    return draw(items, options, palette)


def to_html(
    source: DataFrame, options: ChartOptions = DEFAULT_OPTIONS, **how
) -> DataFrame:
    """Return one row per chart with ``chart_id``, ``n_items`` and the rendered ``html``.

    Intended for many charts of moderate size. ``how`` takes the keyword arguments of
    :func:`draw_charts`. With ``by``, it also accepts ``expected``, a DataFrame whose first column
    lists charts that get the no-data message if they have no rows.
    """
    return concat_fragments(_build_fragments(source, options, **how))


def write_html(
    source: DataFrame, output: str, options: ChartOptions = DEFAULT_OPTIONS, **how
) -> DataFrame:
    """Write one document per chart, of any size, and return a listing of the output files.

    ``how`` takes the same keyword arguments as :func:`to_html`.
    """
    store = Store(source.sparkSession, output)
    files = write_documents(store, _build_fragments(source, options, **how))
    store.commit()
    return files


def _build_fragments(
    source: DataFrame,
    options: ChartOptions,
    by: str | None = None,
    chart_id: str = DEFAULT_CHART_ID,
    expected: DataFrame | None = None,
    **how,
) -> DataFrame:
    drawing = draw_charts(source, options, by=by, chart_id=chart_id, **how)
    if not by:
        return single_chart_fragments(drawing, options, chart_id)
    fragments = chart_fragments(drawing, options.escape)
    if expected is None:
        return fragments
    empty_charts = find_empty_charts(chart_keys(expected), drawing.canvases)
    return union_all(
        fragments, no_data_fragments(empty_charts, lit(options.no_data_message))
    )
