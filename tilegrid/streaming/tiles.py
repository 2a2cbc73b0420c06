"""Streaming jobs that assign tile positions to incoming rows and detect id conflicts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnull,
    left,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tilegrid.functions.geometry import Grid
from tilegrid.jobs.steps import QUARANTINE
from tilegrid.operators.changes import CONTENT
from tilegrid.operators.items import CHART_KEY, SQUARE_KEY, invalid_id_reason
from tilegrid.operators.joins import (
    count_rows_per_key,
    lookup,
    salted_lookup,
    union_all,
)
from tilegrid.operators.ordering import number_rows
from tilegrid.operators.settings import chart_settings, has_valid_sizes
from tilegrid.sources.scratch import materialize
from tilegrid.sources.store import MergedTable, Store
from tilegrid.sources.tables import read_table
from tilegrid.streaming.runner import backfill, start_stream

TILES = "tiles"
ALERTS = "alerts"

_TILES = MergedTable(TILES)
_QUARANTINE = MergedTable(QUARANTINE)
_ALERTS = MergedTable(ALERTS, key=SQUARE_KEY)


def follow_tiles(
    rows: DataFrame, output: str, charts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate rows and append them to ``tiles``, positioned using each chart's size settings.

    Rows with an unknown chart, an invalid chart size or an invalid id go to ``quarantine``.
    Duplicates can arrive arbitrarily late, so the state retains a hash of every distinct row.
    """
    grid = Grid.per_chart()
    settings = chart_settings(charts).withColumn("known", lit(True))
    reason = (
        when(isnull("known"), "unknown_chart")
        .when(~has_valid_sizes(), "bad_size")
        .otherwise(invalid_id_reason())
    )

    def process_batch(batch: DataFrame, store: Store) -> None:
        flagged = salted_lookup(batch, settings, CHART_KEY).withColumn("reason", reason)
        flagged = materialize(
            flagged.select(*CONTENT, "square_size", "per_column", "reason")
        )
        tiles = flagged.filter("reason IS NULL").withColumns(grid.corner("id"))
        store.meanwhile(_TILES.update, store, tiles.select(*CONTENT, "x", "y"))
        _QUARANTINE.update(
            store, flagged.filter("reason IS NOT NULL").select(*CONTENT, "reason")
        )

    return start_stream(
        _deduplicate_stream(rows.select(*CONTENT)),
        output,
        process_batch,
        every,
        stateful=True,
    )


def stream_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the chart rows into deduplicated tiles, using each chart's size settings."""
    job = partial(follow_tiles, charts=read_table(spark, folder, "charts"))
    return backfill(
        job, spark, folder, output, unused=["created_at", "loaded_at"]
    ).read(TILES)


def follow_positions(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming row to ``tiles`` at the next free square of its chart.

    Loads must arrive in order and not span batches. The state holds only a row count per chart.
    """
    input_rows = rows.selectExpr("chart_id", "loaded_at", "id AS old_id", "value")
    counts = input_rows.groupBy(*CHART_KEY).agg(expr("count(*) AS length"))

    def process_batch(batch: DataFrame, store: Store) -> None:
        new_rows = batch.filter("length IS NULL").select(*input_rows.columns)
        # Each chart's running count already includes this batch.
        updated_counts = batch.filter("length IS NOT NULL").select(*counts.columns)
        updated_counts = updated_counts.join(
            count_rows_per_key(new_rows, CHART_KEY), "chart_id"
        )
        numbered = number_rows(new_rows, ["loaded_at", "old_id", "value"], CHART_KEY)
        tiles = salted_lookup(
            numbered, updated_counts, CHART_KEY, like=new_rows
        ).selectExpr(
            "chart_id", "length - n_rows + position AS new_id", "old_id", "value"
        )
        _TILES.update(store, tiles.withColumns(Grid().corner("new_id")))

    return start_stream(
        union_all(input_rows, counts), output, process_batch, every, stateful=True
    )


def stream_append_positions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the chart rows, appending each to its chart without moving existing squares."""
    store = backfill(
        follow_positions, spark, folder, output, unused=["url", "created_at"]
    )
    return store.read(TILES)


def follow_conflicts(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append to ``alerts``, once per square, when rows with the same key have different content.

    Loads must arrive in order. The state holds three hashes per square regardless of row count:
    the first, the minimum and the maximum. The last two differ as soon as there is a conflict.
    """
    hashed_rows = rows.filter("id IS NOT NULL").select(
        *SQUARE_KEY, "loaded_at", _claim()
    )
    squares = hashed_rows.groupBy(*SQUARE_KEY).agg(
        expr("min(struct(loaded_at, claim)) AS first"),
        expr("min(claim) <> max(claim) AS contested"),
    )
    conflicts = squares.filter("contested").select(*SQUARE_KEY, "first")

    def process_batch(batch: DataFrame, store: Store) -> None:
        new_conflicts = batch.filter("first IS NOT NULL").select(*conflicts.columns)
        if ALERTS in store:
            new_conflicts = lookup(
                new_conflicts,
                _ALERTS.rows_for(store, new_conflicts),
                SQUARE_KEY,
                "anti",
            )
        new_rows = batch.filter("first IS NULL").select(*hashed_rows.columns)
        alerts = (
            salted_lookup(new_rows, materialize(new_conflicts), SQUARE_KEY, "inner")
            .filter("claim <> first.claim")
            .groupBy(*SQUARE_KEY, expr("date(first.loaded_at) AS first_day"))
            .agg(expr("date(min(loaded_at)) AS conflict_day"))
        )
        _ALERTS.update(store, alerts)

    return start_stream(
        union_all(hashed_rows, conflicts), output, process_batch, every, stateful=True
    )


def stream_id_conflicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the chart rows and report each square that has conflicting rows."""
    return backfill(
        follow_conflicts, spark, folder, output, unused=["created_at"]
    ).read(ALERTS)


def _claim() -> Column:
    """Return a 128-bit content hash of a row's ``value`` and ``url``."""
    field_hashes = [coalesce(sha2(name, 256), lit("null")) for name in ("value", "url")]
    return unhex(left(sha2(concat(*field_hashes), 256), lit(32))).alias("claim")


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the batch where it first appears.

    The text columns are shuffled, but only their hash is stored in state. All duplicates of a row
    go to one task, so each Arrow batch is deduplicated before the shuffle to reduce skew.
    """
    pre_deduped = rows.mapInArrow(_deduplicate_per_batch, rows.schema)
    return (
        pre_deduped.select("*", _claim())
        .dropDuplicates([*SQUARE_KEY, "claim"])
        .drop("claim")
    )


def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).combine_chunks().to_batches()
