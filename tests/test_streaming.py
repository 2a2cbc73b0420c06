"""Tests that streaming results are correct across micro-batch boundaries, failures and restarts."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    MONDAY,
    Stop,
    create_arrow_table,
    collect_sorted_rows,
    stop,
    write_tables,
)
from tilegrid import Store
from tilegrid.sources.tables import read_table
from tilegrid.streaming import daily, legends, tiles
from tilegrid.streaming.runner import read_feed


class MicroBatchRunner:
    """Writes micro-batches to a file source and restarts the streaming job for each one."""

    def __init__(self, spark, folder, job, table="chart_rows"):
        self.spark = spark
        self.job = job
        self.table = table
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.inbox.mkdir()

    def deliver(self, rows):
        filename = f"load-{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(self.table, rows), self.inbox / filename)
        return self.run()

    def run(self):
        self.job(
            read_feed(self.spark, str(self.inbox), self.table), self.output
        ).awaitTermination()
        return Store(self.spark, self.output)


def day(offset):
    return MONDAY + timedelta(offset)


def test_backfill_resumes_after_failure_and_continues_with_live_rows(
    spark, tmp_path, output, monkeypatch
):
    rows = [(1, 9 - n, "a", None, None, day(n)) for n in range(4)]
    input_dir = write_tables(tmp_path / "tables", chart_rows=rows[:3])
    original_commit = Store.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(
            Store,
            "commit",
            lambda store: stop() if store.version else original_commit(store),
        )
        tiles.stream_append_positions(spark, input_dir, output)
    assert tiles.stream_append_positions(spark, input_dir, output).count() == 3
    assert Store(spark, output).version == 3

    pq.write_table(
        create_arrow_table("chart_rows", rows[3:]), f"{output}/feed/live.parquet"
    )
    live_df = read_feed(spark, f"{output}/feed", "chart_rows")
    tiles.follow_positions(live_df, output).awaitTermination()
    id_mapping = collect_sorted_rows(
        Store(spark, output).read(tiles.TILES), "new_id", "old_id"
    )
    assert id_mapping == [(1, 9), (2, 8), (3, 7), (4, 6)]


def test_invalid_rows_are_quarantined_once(spark, tmp_path):
    charts = create_arrow_table(
        "charts", [{"chart_id": 1}, {"chart_id": 2, "per_column": "x"}]
    )
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        partial(tiles.follow_tiles, charts=spark.createDataFrame(charts)),
    )
    rows = [(1, 21, "a"), (1, 0), (1, None), (2, 1), (3, 1)]
    runner.deliver(rows)
    store = runner.deliver([*rows, (1, 21, "b")])
    assert collect_sorted_rows(store.read(tiles.TILES), "value", "x", "y") == [
        ("a", 24, 24),
        ("b", 24, 24),
    ]
    reasons = [reason for *_, reason in collect_sorted_rows(store.read("quarantine"))]
    assert reasons == ["bad_id", "missing_id", "bad_size", "unknown_chart"]


def test_alert_is_emitted_in_first_conflicting_batch(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, tiles.follow_conflicts)

    def ingest_and_get_alerts(*records):
        store = runner.deliver(
            [(1, 1, value, None, None, day(load_day)) for value, load_day in records]
        )
        return collect_sorted_rows(store.read(tiles.ALERTS))

    expected_alert = (1, 1, date(2026, 3, 2), date(2026, 3, 5))
    assert ingest_and_get_alerts(("m", 0), ("m", 1)) == []
    assert ingest_and_get_alerts(("m", 2), ("n", 3), ("a", 4), ("z", 4)) == [
        expected_alert
    ]
    assert ingest_and_get_alerts(("a", 5), ("b", 6)) == [expected_alert]


def test_values_can_leave_and_reenter_first_seen_legend(spark, tmp_path):
    runner = MicroBatchRunner(
        spark, tmp_path, partial(legends.follow_first_legend, n_slots=2)
    )

    def ingest_and_get_legend(*rows):
        return collect_sorted_rows(
            legends.read_legend(runner.deliver(rows)), "position", "value"
        )

    assert ingest_and_get_legend((1, 5, "a"), (1, 9, "b")) == [(1, "a"), (2, "b")]
    assert ingest_and_get_legend((1, 7, "c")) == [(1, "a"), (2, "c")]
    assert ingest_and_get_legend((1, 5, "c")) == [(1, "a"), (1, "c"), (2, "b")]


def test_finalized_day_ignores_late_rows_without_state_store(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, daily.follow_daily_charts)
    runner.deliver(
        [(1, 1, "a", None, day(0), day(2)), (1, 2, "b", None, day(3), day(3))]
    )
    late_row = (1, 3, "z", None, day(0), day(4))
    undated_row = (1, 4, "c", None, None, day(4))
    store = runner.deliver([late_row, late_row, undated_row])
    assert collect_sorted_rows(daily.read_days(store))[0] == (
        1,
        date(2026, 3, 2),
        1,
        2,
        "a",
        1,
        24,
    )
    assert collect_sorted_rows(store.read(daily.EXCLUDED), "reason") == [
        ("late",),
        ("late",),
        ("undated",),
    ]
    assert not Path(runner.output, "_stream", "state").exists()


def test_future_event_time_does_not_finalize_earlier_days(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, daily.follow_daily_charts)
    runner.deliver(
        [(1, 1, "a", None, day(0), day(0)), (1, 2, "b", None, day(400), day(0))]
    )
    runner.deliver([(1, 3, "c", None, day(0), day(1))])
    store = runner.deliver([(1, 4, "c", None, day(0), day(2))])
    assert collect_sorted_rows(daily.read_days(store), "n_items", "top_value") == [
        (1, "b"),
        (3, "c"),
    ]


def test_on_time_rows_are_counted_regardless_of_event_date_or_batch_delay(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, daily.follow_daily_charts)
    timestamps = [
        datetime(1969, 12, 30),
        datetime(1969, 12, 31),
        datetime(1970, 1, 1),
        day(0),
        day(30),
    ]
    runner.deliver([(1, 1, "a", None, ts, ts) for ts in timestamps])
    store = runner.deliver([(1, 2, "b", None, day(0), day(1))] * 2)
    expected = [
        (ts.date(), *((3, "b") if ts == day(0) else (1, "a"))) for ts in timestamps
    ]
    assert (
        collect_sorted_rows(daily.read_days(store), "chart_day", "n_items", "top_value")
        == expected
    )


def test_backfill_rejects_modified_source_table(spark, tmp_path, output):
    rows = [(1, n, "a", None, None, day(n)) for n in range(3)]
    tiles.stream_append_positions(
        spark, write_tables(tmp_path / "a", chart_rows=rows[:1]), output
    )
    with pytest.raises(ValueError, match="other rows of chart_rows"):
        tiles.stream_append_positions(
            spark, write_tables(tmp_path / "b", chart_rows=rows), output
        )
