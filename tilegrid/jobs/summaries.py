"""Jobs that store compact summaries of large tables: value sketches and a learned palette."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilegrid.operators import clustering
from tilegrid.operators.joins import union_all
from tilegrid.operators.sketches import (
    estimate_distinct,
    merge_sketches,
    build_value_sketches,
)
from tilegrid.options import DEFAULT_SLOTS
from tilegrid.sources.store import MergedTable, Store
from tilegrid.sources.tables import read_rows, read_table

SKETCHES = MergedTable("sketches", merge_sketches)


def approx_distinct_values(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct value count (colors needed) per chart, per dashboard and site-wide.

    The chart rows are merged into the per-chart ``sketches`` in ``output``, so the estimates
    cover every load merged so far. Merging a load is idempotent.
    """
    store = Store(spark, output)
    SKETCHES.update(store, build_value_sketches(read_rows(spark, folder)))
    store.commit()

    sketches_df = store.read(SKETCHES.name)
    dashboards_df = (
        read_table(spark, folder, "charts").select("chart_id", "dashboard_id").dropna()
    )
    scoped_sketches_df = union_all(
        sketches_df.selectExpr(
            "'chart' AS scope_kind", "chart_id AS scope_id", "sketch"
        ),
        sketches_df.join(dashboards_df, "chart_id").selectExpr(
            "'dashboard' AS scope_kind", "dashboard_id AS scope_id", "sketch"
        ),
        sketches_df.selectExpr("'all' AS scope_kind", "0L AS scope_id", "sketch"),
    )
    return estimate_distinct(scoped_sketches_df, ["scope_kind", "scope_id"])


def learn_palette(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Cluster all stored colors into a shared palette and write its slots to ``palette``."""
    palette_df = clustering.learn_palette(
        read_table(spark, folder, "colors"), "hex_value", n_slots
    )
    store = Store(spark, output)
    palette_df = store.replace("palette", palette_df)
    store.commit()
    return palette_df
