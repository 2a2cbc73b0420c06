"""Pipeline steps shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilegrid.operators.drawing import Drawing
from tilegrid.operators.fragments import chart_fragments, refused_colors
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import salted_lookup, union_all
from tilegrid.sources.documents import DOCUMENTS, write_documents
from tilegrid.sources.scratch import materialize
from tilegrid.sources.store import Store

MANIFEST = "manifest"
QUARANTINE = "quarantine"
REJECTED_COLORS = "refused_colors"


def set_aside(store: Store, validated_df: DataFrame, append: bool = False) -> DataFrame:
    """Quarantine rows with a non-null rejection ``reason`` and return the valid rows."""
    return quarantine_materialized(store, materialize(validated_df), append)


def quarantine_materialized(
    store: Store, validated_df: DataFrame, append: bool = False
) -> DataFrame:
    """Like :func:`set_aside`, but for a DataFrame that is already materialized."""
    write = store.append if append else store.replace
    store.meanwhile(write, QUARANTINE, validated_df.filter("reason IS NOT NULL"))
    return validated_df.filter("reason IS NULL").drop("reason")


def write_rendered_charts(
    store: Store,
    drawing: Drawing,
    escape: bool,
    *no_data_dfs: DataFrame,
    append: bool = False,
) -> None:
    """Asynchronously write ``documents`` for a drawing and any no-data fragments.

    Legend entries with an unsafe color fall back to black and are recorded in
    ``refused_colors``.
    """
    fragments_df = union_all(chart_fragments(drawing, escape), *no_data_dfs)
    store.meanwhile(
        lambda: write_documents(store, fragments_df, drawing.keys, append=append)
    )
    write = store.append if append else store.replace
    store.meanwhile(write, REJECTED_COLORS, refused_colors(drawing, escape))


def delete_chart_outputs(store: Store, charts: DataFrame) -> None:
    """Delete the given charts from the store's output tables so they can be re-rendered."""
    for table_name in (DOCUMENTS, MANIFEST, QUARANTINE, REJECTED_COLORS):
        if table_name in store:
            remaining_df = salted_lookup(
                store.read(table_name), charts, CHART_KEY, "anti"
            )
            store.meanwhile(store.replace, table_name, remaining_df)
    store.wait()
