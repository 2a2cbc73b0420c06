"""Jobs that incrementally refresh stored rows and their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tilegrid.jobs.steps import delete_chart_outputs, set_aside, write_rendered_charts
from tilegrid.jobs.stored_rows import CHANGES, current_rows, open_rows, unmerged_changes
from tilegrid.operators import changes as merging
from tilegrid.operators.changes import CONTENT, UPDATE, content_difference
from tilegrid.operators.drawing import draw
from tilegrid.operators.fragments import no_data_fragments
from tilegrid.operators.items import CHART_KEY, SQUARE_KEY, split_possible_duplicates
from tilegrid.operators.joins import count_rows_per_key, sparse_lookup, union_all
from tilegrid.operators.palettes import Palette
from tilegrid.options import ChartOptions
from tilegrid.sources.scratch import materialize
from tilegrid.sources.store import Store
from tilegrid.sources.tables import read_changes, read_rows, read_table

REFRESH_OPTIONS = ChartOptions(no_data_message="No data found.")


def merge_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the updates in ``row_changes`` to a copy of the chart rows and return the result.

    Square keys matched by multiple updates are left unchanged and written to ``ambiguous_keys``.
    The merged result is written to ``rows``.
    """
    changes_df = read_table(spark, folder, "row_changes")
    updates_df = (
        changes_df.filter(col("op") == UPDATE).select("change_id", *CONTENT).distinct()
    )
    target_df = read_table(spark, folder, "chart_rows").select(*CONTENT)
    store = Store(spark, output)
    store.meanwhile(
        store.replace, "ambiguous_keys", merging.ambiguous_keys(updates_df, SQUARE_KEY)
    )
    merged_df = store.replace(
        "rows",
        merging.merge_update(target_df, updates_df, SQUARE_KEY, ["value", "url"]),
    )
    store.commit()
    return merged_df


def refresh_changed_charts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: ChartOptions = REFRESH_OPTIONS,
    catalog: str | None = None,
) -> DataFrame:
    """Merge row changes into the stored rows and re-render only the charts that changed.

    A new ``output`` is initialized from the chart rows. See :func:`refresh` for the return value.
    To preserve per-chart options, use ``maintain_site``.
    """
    store = open_rows(read_rows(spark, folder, "url"), output)
    return refresh(store, read_changes(spark, folder), options, catalog)


def refresh(
    store: Store,
    changes_df: DataFrame,
    options: ChartOptions = REFRESH_OPTIONS,
    catalog: str | None = None,
) -> DataFrame:
    """Merge changes into a store's rows and replace the ``documents`` of the changed charts.

    Both take effect in one commit. Stale or already merged changes are ignored. If rows share a
    square key, the first in byte order is rendered and the rest are written to ``quarantine``.

    Returns:
        Per chart, the row counts before and after, the numbers of rows added and removed, and the
        ``outcome``: ``kept``, ``created``, ``emptied`` or ``redrawn``.
    """
    pending_df = materialize(unmerged_changes(store, changes_df))
    replaced_df = current_rows(store, only=pending_df.select(*SQUARE_KEY))
    diff_df = content_difference(replaced_df, pending_df.filter(merging.is_live()))
    report_df = materialize(
        _build_refresh_report(current_rows(store), changes_df.filter("id > 0"), diff_df)
    )
    if not pending_df.isEmpty():
        CHANGES.update(store, pending_df)
        _render_changed_charts(
            store, report_df, options, Palette.named_by(store.spark, options, catalog)
        )
        store.commit()
    return report_df


def _build_refresh_report(
    before_df: DataFrame, changes_df: DataFrame, diff_df: DataFrame
) -> DataFrame:
    metrics_df = union_all(
        count_rows_per_key(before_df, CHART_KEY).toDF("chart_id", "n_before"),
        changes_df.select(*CHART_KEY),
        diff_df,
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_before", "n_added", "n_removed")
    ]
    outcome = (
        when(expr("n_added + n_removed = 0"), "kept")
        .when(expr("n_before = 0"), "created")
        .when(expr("n_after = 0"), "emptied")
        .otherwise("redrawn")
    )
    return (
        metrics_df.groupBy(*CHART_KEY)
        .agg(*sum_exprs)
        .withColumn("n_after", expr("n_before + n_added - n_removed"))
        .select(
            *CHART_KEY,
            "n_before",
            "n_after",
            "n_added",
            "n_removed",
            outcome.alias("outcome"),
        )
    )


def _render_changed_charts(
    store: Store, report_df: DataFrame, options: ChartOptions, palette: Palette
) -> None:
    changed_charts_df = report_df.filter("outcome <> 'kept'").select(*CHART_KEY)
    rows_df = materialize(current_rows(store, only=changed_charts_df).select(*CONTENT))
    min_content = expr("min(struct(value, url)) AS shown")
    possible_duplicates_df, _ = split_possible_duplicates(rows_df)
    squares_df = possible_duplicates_df.groupBy(*SQUARE_KEY).agg(
        min_content, expr("count(*) AS n_rows")
    )
    duplicates_df = materialize(squares_df.filter("n_rows > 1"))
    reason = expr("IF(struct(value, url) <> shown, 'repeated_id', NULL) AS reason")
    validated_df = sparse_lookup(
        rows_df, duplicates_df, SQUARE_KEY, sizes=duplicates_df
    ).select(*CONTENT, reason)
    delete_chart_outputs(store, changed_charts_df)
    drawing = draw(set_aside(store, validated_df, append=True), options, palette)
    no_data_df = no_data_fragments(
        report_df.filter("outcome = 'emptied'"), lit(options.no_data_message)
    )
    write_rendered_charts(store, drawing, options.escape, no_data_df, append=True)
