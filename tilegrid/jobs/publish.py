"""Resumable batch publishing of charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tilegrid.jobs.steps import REJECTED_COLORS
from tilegrid.operators.drawing import draw
from tilegrid.operators.fragments import chart_fragments, parse_lines, refused_colors
from tilegrid.operators.items import CHART_KEY, filter_valid_items
from tilegrid.operators.joins import lookup, estimate_rows_per_key
from tilegrid.operators.ordering import balanced_range_filters
from tilegrid.operators.palettes import Palette
from tilegrid.options import DEFAULT_OPTIONS, ChartOptions
from tilegrid.sources.documents import read_lines, write_documents
from tilegrid.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tilegrid.sources.store import Store
from tilegrid.sources.tables import read_rows

LEDGER = "published"


def publish_charts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: ChartOptions = DEFAULT_OPTIONS,
    n_batches: int = 16,
    stop_after: int | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Write an escaped document for every non-empty chart not yet published to the output.

    Charts are batched by id range. Each batch's documents are written, read back to count their
    elements, and committed together with their rows in the ``published`` ledger. An interruption
    loses at most the current batch, whose files remain uncommitted. A run with no pending charts
    writes nothing. To publish with per-chart options, use ``maintain_site``.

    Args:
        stop_after: End the run after this many batches, for example to fit a time window.
        catalog: The catalog folder used to look up ``options.palette_name``.

    Returns:
        The ledger, with each document's element counts and the ``run_no`` that published it.
    """
    store = Store(spark, output)
    rows_df = read_rows(spark, folder, "url")
    run_no = store.notes.get("run_no", 0) + 1
    if LEDGER in store:
        rows_df = lookup(
            rows_df,
            store.read(LEDGER),
            CHART_KEY,
            "anti",
            estimate_rows_per_key(rows_df, CHART_KEY),
        )
    pending_df = materialize(filter_valid_items(rows_df))
    if LEDGER in store and pending_df.isEmpty():
        return store.read(LEDGER)

    palette = Palette.named_by(spark, options, catalog)
    for batch_filter in balanced_range_filters(pending_df, "chart_id", n_batches)[
        :stop_after
    ]:
        with scratch_scope():
            drawing = draw(pending_df.filter(batch_filter), options, palette)
            store.append(REJECTED_COLORS, refused_colors(drawing))
            files_df = write_documents(
                store, chart_fragments(drawing, escape=True), append=True
            )
        counts_df = _count_contents(
            read_lines(store, files_df.select("chart_id", "path"))
        )
        store.append(LEDGER, counts_df.withColumn("run_no", lit(run_no)))
        store.notes["run_no"] = run_no
        store.commit()
    return store.read(LEDGER)


def publish_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish all charts in two runs, stopping halfway and resuming, and return the ledger."""
    output = output or create_scratch_folder(spark)
    publish_charts(spark, folder, output, n_batches=2, stop_after=1)
    return publish_charts(spark, folder, output, n_batches=1)


def _count_contents(lines_df: DataFrame) -> DataFrame:
    return (
        parse_lines(lines_df)
        .groupBy(*CHART_KEY)
        .agg(
            expr("count_if(kind = 'tile') AS n_tiles"),
            expr("count_if(kind = 'tick') AS n_ticks"),
            expr("count_if(kind = 'legend') AS n_legend"),
            expr("count_if(kind = 'style') AS n_styles"),
            expr("max(width) AS width"),
        )
    )
