"""Tests that jobs avoid broadcasting unbounded tables and minimize shuffles."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    MONDAY,
    parse,
    collect_sorted_rows,
    session_settings,
    write_tables,
)
from tilegrid.cli import get_chart_commands
from tilegrid.operators import joins
from tilegrid.streaming import runner

N_CHARTS, N_IDS = 20, 200
N_ROWS = N_CHARTS * N_IDS


def get_shuffle_stats(plan):
    """Yield the column names and row count of each shuffle in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from get_shuffle_stats(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from get_shuffle_stats(plan.plan())
    elif plan.nodeName() == "Exchange":
        columns = {name.lstrip("_") for name in plan.schema().fieldNames()}
        yield columns, plan.metrics().apply("shuffleRecordsWritten").value()
    for index in range(plan.children().size()):
        yield from get_shuffle_stats(plan.children().apply(index))


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Yield a function that counts rows shuffled with a given column during Parquet writes.

    Auto-broadcast and the salting size threshold are disabled so all tables are treated as large.
    """
    shuffle_stats = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **options):
        df = writer._df.select("*")
        df.collect()
        shuffle_stats.extend(
            list(get_shuffle_stats(df._jdf.queryExecution().executedPlan()))
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    monkeypatch.setattr(joins, "MIN_SALTED_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda column: sum(
            n_rows for columns, n_rows in shuffle_stats if column in columns
        )


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Write identical charts, adding a duplicate row, an ID conflict and an update to the first."""
    rows = [
        (c, i, f"v{i % 3}", f"/{i}")
        for c in range(N_CHARTS)
        for i in range(1, N_IDS + 1)
    ]
    rows += [rows[0], (0, 2, "rival", None)]
    return write_tables(
        tmp_path_factory.mktemp("site"),
        charts=[
            dict(chart_id=c, dashboard_id=c % 4, color_set_name="s")
            for c in range(N_CHARTS)
        ],
        color_sets=[(1, "s", "gray")],
        colors=[(1, "red", 1), (2, "blue", 1)],
        chart_rows=[(*row, MONDAY, MONDAY) for row in rows],
        row_changes=[(1, 0, 100, "U", "changed", None, MONDAY)],
        color_inserts=[(1, 3, "green", 1)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_matches_lookup_when_key_filter_has_collisions(
    spark, at_scale, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    df = spark.range(500).selectExpr("IF(id < 300, id, NULL) AS key", "id")
    lookup_df = spark.range(30).selectExpr("nullif(id * 7, 0) AS key", "id AS found")
    expected = collect_sorted_rows(joins.lookup(df, lookup_df, ["key"], how))
    assert (
        collect_sorted_rows(joins.sparse_lookup(df, lookup_df, ["key"], how))
        == expected
    )


def test_micro_batch_is_deduplicated_and_excludes_hash_column(spark, site, monkeypatch):
    batch_stats = []
    original_materialize = runner.materialize

    def materialize_spy(*args):
        batch_df = original_materialize(*args)
        batch_stats.append((batch_df.columns, batch_df.count()))
        return batch_df

    monkeypatch.setattr(runner, "materialize", materialize_spy)
    assert get_chart_commands()["stream_tiles"](spark, site).count() == N_ROWS + 1
    assert batch_stats == [(["chart_id", "id", "value", "url"], N_ROWS + 1)]


def test_initial_snapshot_shuffles_only_candidate_duplicates(
    spark, site, shuffled, output
):
    get_chart_commands()["stream_apply_changes"](spark, site).write.parquet(output)
    assert spark.read.parquet(output).count() == N_ROWS + 1
    assert 0 < shuffled("url") < N_ROWS / 10
