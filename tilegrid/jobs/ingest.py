"""Ingestion jobs for raw source results and exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tilegrid.functions.text import parse_digits
from tilegrid.jobs.steps import MANIFEST, QUARANTINE, set_aside, write_rendered_charts
from tilegrid.operators.changes import CONTENT
from tilegrid.operators.drawing import Drawing, draw
from tilegrid.operators.items import CHART_KEY, bind_cells, validate_rows
from tilegrid.operators.joins import union_all
from tilegrid.operators.palettes import Palette
from tilegrid.operators.ranking import value_counts
from tilegrid.options import DEFAULT_OPTIONS, ChartOptions
from tilegrid.sources.exports import read_export
from tilegrid.sources.scratch import materialize, scratch_scope
from tilegrid.sources.store import Store
from tilegrid.sources.tables import read_table


def stage_source_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Map source cells to columns by position and return each row with its validation ``status``.

    Writes valid rows to ``rows``, and invalid rows with their raw cells to ``quarantine``.
    """
    parsed_df = bind_cells(read_table(spark, folder, "source_rows"))
    staged_df = materialize(
        parsed_df.selectExpr(
            "row_id",
            *CONTENT,
            "coalesce(reason, 'ok') AS status",
            "IF(reason IS NULL, NULL, cells) AS cells",
        )
    )
    store = Store(spark, output)
    store.meanwhile(
        store.replace, "rows", staged_df.filter("status = 'ok'").select(*CONTENT)
    )
    rejected_df = staged_df.filter("status <> 'ok'")
    store.replace(
        QUARANTINE, rejected_df.select("row_id", "chart_id", "cells", "status")
    )
    store.commit()
    return staged_df.drop("cells")


def render_export(
    spark: SparkSession,
    folder: str,
    file_format: str,
    output: str | None = None,
    options: ChartOptions = DEFAULT_OPTIONS,
    catalog: str | None = None,
) -> DataFrame:
    """Render charts from a folder of ``csv`` or ``json`` records (chart_id, id, value, url).

    Writes ``documents``, ``manifest`` and ``quarantine``. Returns the manifest, one row per chart.
    """
    rejection_reason = (
        when(isnotnull("malformed"), "malformed")
        .when(isnull("chart_id"), "missing_chart")
        .when(isnull("id_text"), "missing_id")
        .when(expr("id IS NULL OR id < 1"), "bad_id")
    )
    store = Store(spark, output)
    palette = Palette.named_by(spark, options, catalog)
    with scratch_scope():
        records_df = materialize(read_export(spark, folder, file_format))
        records_df = records_df.withColumns(
            {"id_text": col("id"), "id": parse_digits("id")}
        )
        items_df = set_aside(store, validate_rows(records_df, rejection_reason)).select(
            *CONTENT
        )
        drawing = draw(items_df, options, palette)
        write_rendered_charts(store, drawing, options.escape)
        totals_df = _aggregate_export_totals(records_df, items_df, drawing)
        store.replace(
            MANIFEST, totals_df.select(lit(file_format).alias("file_format"), "*")
        )
        store.commit()
    return store.read(MANIFEST)


def _aggregate_export_totals(
    records_df: DataFrame, items_df: DataFrame, drawing: Drawing
) -> DataFrame:
    metrics_df = union_all(
        records_df.filter("chart_id IS NOT NULL").selectExpr("chart_id", "1 AS n_read"),
        items_df.selectExpr(
            "chart_id", "octet_length(concat_ws('', value, url)) AS text_bytes"
        ),
        value_counts(items_df).selectExpr(
            "chart_id", "n_rows AS n_items", "1 AS n_values"
        ),
        drawing.legend.filter("is_other").selectExpr("chart_id", "n_rows AS n_others"),
        drawing.canvases.select("chart_id", "width"),
    )
    metric_names = ["n_read", "n_items", "n_values", "n_others", "text_bytes"]
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names]
    return metrics_df.groupBy(*CHART_KEY).agg(*sum_exprs, expr("max(width) AS width"))
