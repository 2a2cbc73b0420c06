"""Apply a CDC stream of inserts, updates and deletes to the stored chart rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilegrid.jobs.stored_rows import CHANGES, current_rows, open_rows
from tilegrid.operators.changes import winning_changes
from tilegrid.sources.store import Store
from tilegrid.sources.tables import read_rows
from tilegrid.streaming.runner import backfill, start_stream


def follow_changes(
    changes: DataFrame, output: str, starting_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of changes into the stored rows.

    The latest change per square takes precedence, even with out-of-order or duplicate delivery.
    Each batch writes only the squares that it changes.
    """
    open_rows(starting_rows, output)

    def process_batch(batch: DataFrame, store: Store) -> None:
        CHANGES.update(store, winning_changes(batch))

    return start_stream(changes, output, process_batch, every)


def stream_apply_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the row changes into the chart rows, and return the resulting table."""
    job = partial(follow_changes, starting_rows=read_rows(spark, folder, "url"))
    return current_rows(backfill(job, spark, folder, output, "row_changes"))
