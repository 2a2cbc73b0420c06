from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import Stop, collect_sorted_rows, session_settings, stop
from tilegrid.sources import store as stores
from tilegrid.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tilegrid.sources.store import MergedTable, Store


def test_writes_become_visible_atomically_on_commit(spark, output):
    writer = Store(spark, output)
    writer.replace("a", spark.range(1))
    writer.commit()
    writer.append("a", spark.range(1, 2))
    writer.meanwhile(writer.replace, "b", spark.range(5, 6))
    old_snapshot = Store(spark, output)
    writer.commit()
    new_snapshot = Store(spark, output)
    assert (collect_sorted_rows(old_snapshot.read("a")), "b" in old_snapshot) == (
        [(0,)],
        False,
    )
    assert (
        collect_sorted_rows(new_snapshot.read("a")),
        collect_sorted_rows(new_snapshot.read("b")),
    ) == ([(0,), (1,)], [(5,)])


def test_failed_background_write_aborts_commit(spark, output):
    writer = Store(spark, output)
    writer.meanwhile(stop)
    with pytest.raises(Stop):
        writer.commit()
    assert Store(spark, output).version == 0


def test_rejects_conflicting_commit_from_concurrent_writer(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_store_opens_latest_committed_version(spark, output):
    writer = Store(spark, output)
    for version in range(1, 20):
        writer.commit()
        assert Store(spark, output).version == version


def test_compaction_preserves_merged_table_contents(spark, monkeypatch):
    monkeypatch.setattr(stores, "MAX_UNMERGED_WRITES", 2)
    table = MergedTable("sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    store = Store(spark)
    for _ in range(4):
        table.update(store, spark.range(2).withColumn("n", col("id") + 1))
    assert collect_sorted_rows(table.read(store)) == [(0, 4), (1, 8)]
    assert len(store.folders("sums")) == 2


def test_keyed_table_is_compacted_and_key_lookup_avoids_full_scan(spark, monkeypatch):
    monkeypatch.setattr(stores, "MAX_UNMERGED_WRITES", 2)
    table = MergedTable("rows", key=("key",))
    store = Store(spark)
    for _ in range(10):
        table.update(store, spark.range(20_000).withColumn("key", col("id") % 5000))
    assert len(store.folders("rows")) == 2 and table.read(store).count() == 200_000
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.rows_for(store, spark.range(7, 8).toDF("key"))
        assert sorted(matched_df.collect()) == sorted(
            [(n, 7) for n in range(7, 20_000, 5000)] * 10
        )
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 0 < scan.metrics().apply("numOutputRows").value() < 4000


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR) in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_uri = create_scratch_folder(spark)
    with scratch_scope():
        scoped_uri = create_scratch_folder(spark)
    folders = [
        Path(uri.removeprefix("file:"))
        for uri in (outer_uri, scoped_uri, create_scratch_folder(spark))
    ]
    assert [folder.exists() for folder in folders] == [True, False, True]
