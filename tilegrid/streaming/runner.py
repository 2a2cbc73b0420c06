"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when
from pyspark.sql.streaming import StreamingQuery

from tilegrid.operators.ordering import balanced_range_filters
from tilegrid.session import default_settings
from tilegrid.sources.files import Folder
from tilegrid.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    max_source_bytes,
)
from tilegrid.sources.store import Store
from tilegrid.sources.tables import (
    SCHEMAS,
    blanks_to_nulls,
    compute_table_digest,
    read_table,
)

FEED = "feed"
BACKLOG = "_backlog"
MIN_BACKFILL_BATCHES = 3
BYTES_PER_BACKFILL_BATCH = 2**37
BYTES_PER_STATE = 2**29

# For each table, a numeric expression that is non-decreasing in arrival order.
ARRIVAL_ORDER = {
    "chart_rows": "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', loaded_at)",
    "row_changes": "change_id",
}

STREAM_SETTINGS = {
    # The state holds a key per tile or per value, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output depends on a watermark, so an empty micro-batch would have nothing to commit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Store], None]
StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def read_feed(
    spark: SparkSession, feed: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using a table's schema, with blanks as nulls.

    Args:
        max_batch_bytes: Splits a backlog into batches at file boundaries. If a job must process
            each load in a single batch, each load must then be a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return blanks_to_nulls(reader.parquet(feed), "value", "url")


def start_stream(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    every: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Apply ``handler`` to each micro-batch of a stream and commit its writes to the store.

    Each commit records its batch id, so a committed batch that Spark replays after a restart is
    skipped. If the query stops before the commit, none of the batch's writes are visible.

    Args:
        every: The trigger interval, such as ``"15 minutes"``. By default the query processes all
            available data and stops, which suits scheduled runs.
        stateful: Whether the stream has a stateful operator. For an aggregation, each batch holds
            the updated groups; if the handler also needs the input rows, pass a union of the two.
    """
    spark = stream.sparkSession

    @scratch_scope()
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stateful:
            # Evaluating a batch updates the state store, so do it exactly once, even for a skipped
            # batch. Reading it back in the outer session re-enables adaptive query execution.
            batch = materialize(batch, spark)
        store = Store(spark, output)
        if batch_id <= store.notes.get("batch_id", -1):
            log.warning(
                "skipping batch %d, which %s already holds", batch_id, store.root
            )
            return
        store.notes["batch_id"] = batch_id
        handler(batch, store)
        store.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session configuration at startup.
    with default_settings(spark, STREAM_SETTINGS):
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{output}/_stream")


def backfill(
    job: StreamingJob,
    spark: SparkSession,
    folder: str,
    output: str | None,
    table: str = "chart_rows",
    unused: Sequence[str] = (),
) -> Store:
    """Replay a stored table through a streaming job in several batches, in arrival order.

    Batches are delivered to the ``feed`` subfolder of ``output``, which can later take live data.
    The job is restarted for each batch, as it would be by a scheduler, and an interrupted backfill
    resumes where it left off. Returns the job's store.

    Args:
        unused: Columns that the job does not read and that can be dropped from the feed.

    Raises:
        ValueError: If ``output`` was backfilled from different source data.
    """
    rows = read_table(spark, folder, table)
    root = Folder(spark, output or create_scratch_folder(spark))
    digest = compute_table_digest(rows) if output else ""
    if not root.exists(BACKLOG):
        _prepare_backlog(root, rows, expr(ARRIVAL_ORDER[table]), unused, digest)
    elif root.read_text(f"{BACKLOG}/_digest") != digest:
        raise ValueError(
            f"{root.uri} was backfilled from other rows of {table}; "
            f"put new rows into its {FEED} folder, or choose another output"
        )

    # The number of state partitions is fixed once a stream starts, so size it for the table.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, max_source_bytes(rows) // BYTES_PER_STATE
    )

    def process_available() -> None:
        with default_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            query = job(read_feed(spark, f"{root.uri}/{FEED}", table), root.uri)
        query.awaitTermination()

    if root.glob(f"{FEED}/*"):
        process_available()
    root.create_folder(FEED)
    for load_path in sorted(root.glob(f"{BACKLOG}/load=*")):
        root.rename(load_path, load_path.replace(f"{BACKLOG}/load=", f"{FEED}/load-"))
        process_available()
    return Store(spark, root.uri)


def _prepare_backlog(
    root: Folder,
    rows: DataFrame,
    arrival_order: Column,
    unused: Sequence[str],
    digest: str,
) -> None:
    """Partition a table into size-bounded loads in one pass, or one empty load if it is empty."""
    n_loads = max(
        MIN_BACKFILL_BATCHES, max_source_bytes(rows) // BYTES_PER_BACKFILL_BATCH
    )
    range_filters = enumerate(balanced_range_filters(rows, arrival_order, n_loads))
    load_id = coalesce(
        *[when(in_range, f"{index:06d}") for index, in_range in range_filters]
    )
    staging_name = f"{BACKLOG}-{uuid4().hex}"
    staging = Folder(rows.sparkSession, f"{root.uri}/{staging_name}")
    rows.withColumn("load", load_id).drop(*unused).write.parquet(
        staging.uri, partitionBy="load"
    )
    if not staging.glob("load=*"):
        rows.write.parquet(f"{staging.uri}/load=000000")
    staging.create_text("_digest", digest)
    root.rename(staging_name, BACKLOG)
