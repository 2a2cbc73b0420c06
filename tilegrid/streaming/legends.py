"""Incrementally updated legends that handle late and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tilegrid.functions.geometry import Grid
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import salted_lookup, union_all
from tilegrid.operators.legends import counts_with_totals, frequency_legend
from tilegrid.operators.ordering import top_per_group
from tilegrid.options import DEFAULT_SLOTS
from tilegrid.sources.store import MergedTable, Store
from tilegrid.streaming.runner import backfill, start_stream

_UNUSED_COLUMNS = ("url", "created_at", "loaded_at")


def _latest_per_chart(entries: DataFrame) -> DataFrame:
    latest = entries.groupBy(*CHART_KEY).agg(expr("max(batch_id) AS batch_id"))
    return salted_lookup(entries, latest, ["chart_id", "batch_id"], "semi")


def _merge_first_ids(values: DataFrame) -> DataFrame:
    return values.groupBy("chart_id", "value").agg(expr("min(first_id) AS first_id"))


# Each batch writes the full legend of every affected chart, superseding the previous version.
LEGEND = MergedTable("legend", _latest_per_chart, key=CHART_KEY)
FIRST_IDS = MergedTable("first_ids", _merge_first_ids, key=CHART_KEY)


def read_legend(store: Store) -> DataFrame:
    """Return the current legends written by either legend job."""
    return LEGEND.read(store).drop("batch_id")


def follow_first_legend(
    rows: DataFrame, output: str, every: str | None = None, n_slots: int = DEFAULT_SLOTS
) -> StreamingQuery:
    """Maintain the values with each chart's ``n_slots`` smallest first ids in ``legend``.

    ``first_ids`` retains every value, because an evicted value re-enters the legend if two entries
    later tie on their first id.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        updates = FIRST_IDS.update(store, _merge_first_ids(batch))
        values = _merge_first_ids(FIRST_IDS.rows_for(store, updates))
        first_ids = values.select("chart_id", "first_id").distinct()
        positions = top_per_group(
            first_ids, n_slots, ["first_id"], CHART_KEY, "position"
        )
        legend = salted_lookup(values, positions, ["chart_id", "first_id"], "inner")
        _publish_legend(
            store, legend.select("chart_id", "value", "position", "first_id")
        )

    valid_rows = rows.filter("id > 0").selectExpr("chart_id", "value", "id AS first_id")
    return start_stream(valid_rows, output, process_batch, every)


def stream_legend_first(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the chart rows into each chart's legend of first-seen values."""
    return read_legend(
        backfill(follow_first_legend, spark, folder, output, unused=_UNUSED_COLUMNS)
    )


def follow_frequent_legend(
    rows: DataFrame, output: str, every: str | None = None, n_slots: int = DEFAULT_SLOTS
) -> StreamingQuery:
    """Maintain each chart's most frequent values, "others" entry and canvas width in ``legend``.

    The state store holds the exact count of every value. Counts never decrease, so the new legend
    can be computed from the previous one and the values updated in the batch.
    """

    def process_batch(counts: DataFrame, store: Store) -> None:
        if LEGEND.name in store:
            entries = LEGEND.rows_for(store, counts.filter("is_total")).filter(
                "NOT is_other"
            )
            previous = entries.selectExpr(
                *CHART_KEY, "label AS value", "false AS is_total", "n_rows"
            )
            candidates = union_all(counts, previous).groupBy(
                "chart_id", "value", "is_total"
            )
            counts = candidates.agg(expr("max(n_rows) AS n_rows"))
        legend = frequency_legend(counts, n_slots)
        _publish_legend(
            store, legend.withColumn("width", Grid().width("total")).drop("total")
        )

    return start_stream(
        counts_with_totals(rows), output, process_batch, every, stateful=True
    )


def stream_legend_frequent(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the chart rows into each chart's legend of most frequent values."""
    return read_legend(
        backfill(follow_frequent_legend, spark, folder, output, unused=_UNUSED_COLUMNS)
    )


def _publish_legend(store: Store, legend: DataFrame) -> None:
    LEGEND.update(store, legend.withColumn("batch_id", lit(store.notes["batch_id"])))
