"""Jobs that render a chart for every expected group key, including keys with no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from tilegrid.jobs.steps import MANIFEST, set_aside, write_rendered_charts
from tilegrid.operators.drawing import draw
from tilegrid.operators.fragments import no_data_fragments
from tilegrid.operators.items import (
    CHART_KEY,
    bind_items,
    chart_keys,
    invalid_id_reason,
    validate_rows,
)
from tilegrid.operators.ordering import with_position
from tilegrid.operators.palettes import Palette
from tilegrid.options import DEFAULT_OPTIONS, ChartOptions
from tilegrid.sources.scratch import materialize, scratch_scope
from tilegrid.sources.store import Store
from tilegrid.sources.tables import read_table

OPEN_ORDER_OPTIONS = ChartOptions(
    colors="red,green,blue", no_data_message="No open orders."
)


def render_expected_groups(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: ChartOptions = OPEN_ORDER_OPTIONS,
    catalog: str | None = None,
) -> DataFrame:
    """Render a chart of each customer's open orders, oldest first and colored by priority.

    Customers with no open orders get the no-data message. See :func:`render_groups` for the result.
    """
    open_orders = read_table(spark, folder, "orders").filter("o_orderstatus = 'O'")
    numbered = with_position(open_orders, ["o_orderdate", "o_orderkey"], ["o_custkey"])
    link = expr("'/order/' || o_orderkey")
    rows = numbered.select("position", "o_orderpriority", link, "o_custkey")
    customers = read_table(spark, folder, "customer").select("c_custkey")
    return render_groups(rows, "o_custkey", customers, output, options, catalog)


def render_groups(
    source: DataFrame,
    by: str,
    expected: DataFrame,
    output: str | None = None,
    options: ChartOptions = DEFAULT_OPTIONS,
    catalog: str | None = None,
) -> DataFrame:
    """Write a document for each key in the first column of ``expected``, and return the manifest.

    The first three columns of ``source`` are id, value and url, and ``by`` names its group column.
    An empty group renders only ``options.no_data_message``. Rows with a null or unexpected group
    key, or an invalid id, are written to ``quarantine``.

    Returns:
        One row per chart with ``chart_id``, ``status`` and ``n_items``. ``rendered`` charts also
        have ``n_legend``, ``n_others`` and ``width``, and ``no_data`` charts have a ``message``.
    """
    store = Store(source.sparkSession, output)
    with scratch_scope():
        palette = Palette.named_by(store.spark, options, catalog)
        charts = materialize(chart_keys(expected))
        rows = materialize(bind_items(source, by))
        reject_reason = when(isnull("chart_id"), "missing_chart").otherwise(
            invalid_id_reason()
        )
        drawing = draw(
            set_aside(store, validate_rows(rows, reject_reason, charts)),
            options,
            palette,
        )
        legend_stats = drawing.legend.groupBy(*CHART_KEY).agg(
            expr("count(*) AS n_legend"),
            expr("sum(IF(is_other, n_rows, 0)) AS n_others"),
        )
        chart_stats = drawing.canvases.join(legend_stats, "chart_id")
        manifest = charts.join(chart_stats, "chart_id", "left").select(
            "chart_id",
            expr("IF(n_items IS NULL, 'no_data', 'rendered') AS status"),
            expr("coalesce(n_items, 0) AS n_items"),
            "n_legend",
            "n_others",
            "width",
            when(isnull("width"), lit(options.no_data_message)).alias("message"),
        )
        manifest = store.replace(MANIFEST, manifest)
        messages = no_data_fragments(manifest.filter("status = 'no_data'"), "message")
        write_rendered_charts(store, drawing, options.escape, messages)
        store.commit()
    return manifest
