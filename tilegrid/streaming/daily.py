"""Daily chart aggregates by event time, finalized after a grace period.

A row is late if it was loaded more than ``GRACE_DAYS`` after its creation date, so lateness depends
only on the row. No watermark is used, because it would depend on batch boundaries and silently drop
late rows. Counts are persisted in the store, and each batch reads only the days that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tilegrid.functions.geometry import Grid
from tilegrid.operators.joins import salted_lookup, union_all
from tilegrid.operators.ranking import most_frequent_value, value_counts
from tilegrid.sources.store import MergedTable, Store
from tilegrid.streaming.runner import backfill, start_stream

GRACE_DAYS = 2

DAY_KEY = ("chart_id", "chart_day")
EXCLUDED = "set_aside"


def _merge_days(reports: DataFrame) -> DataFrame:
    """Sum the late counts per chart and day, and take the max (latest) of each running total."""
    return reports.groupBy(*DAY_KEY).agg(
        expr("coalesce(max(n_items), 0) AS n_items"),
        expr("coalesce(sum(n_late), 0) AS n_late"),
        most_frequent_value("top_value", expr("coalesce(top_count, 0)")).alias(
            "top_value"
        ),
        expr("max(top_count) AS top_count"),
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAY_KEY, "value").agg(expr("sum(n_rows) AS n_rows"))


DAYS = MergedTable("days", _merge_days)
COUNTS = MergedTable("value_counts", _merge_counts, key=("chart_day",))


def read_days(store: Store) -> DataFrame:
    """Return the current metrics per chart and day, including days not yet finalized."""
    return DAYS.read(store).withColumn(
        "width", Grid().width(expr("nullif(n_items, 0)"))
    )


def follow_daily_charts(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each day's counts and most frequent value in ``days``.

    Late and undated rows are written to the ``EXCLUDED`` table. Loads may arrive in any order.
    """
    is_late = expr(f"datediff(date(loaded_at), chart_day) > {GRACE_DAYS}")
    reason = when(isnull("chart_day"), "undated").when(is_late, "late")
    flagged = rows.withColumn("chart_day", to_date("created_at")).withColumn(
        "reason", reason
    )

    def process_batch(batch: DataFrame, store: Store) -> None:
        excluded = MergedTable(EXCLUDED).update(
            store, batch.filter("reason IS NOT NULL")
        )
        deltas = COUNTS.update(
            store, value_counts(batch.filter("reason IS NULL"), DAY_KEY)
        )
        counts = COUNTS.rows_for(store, deltas)
        counts = _merge_counts(
            salted_lookup(counts, deltas.select(*DAY_KEY).distinct(), DAY_KEY, "semi")
        )
        on_time_stats = counts.groupBy(*DAY_KEY).agg(
            expr("sum(n_rows) AS n_items"),
            most_frequent_value().alias("top_value"),
            expr("max(n_rows) AS top_count"),
        )
        late_rows = excluded.filter("reason = 'late'").selectExpr(
            *DAY_KEY, "1L AS n_late"
        )
        DAYS.update(store, _merge_days(union_all(on_time_stats, late_rows)))

    return start_stream(flagged, output, process_batch, every)


def stream_daily_charts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the chart rows into one summary per chart and creation date."""
    return read_days(backfill(follow_daily_charts, spark, folder, output))
