"""Deterministic range sharding for writers that must produce reproducible files.

Spark's range partitioner samples its input, so its boundaries depend on the input partitioning.
This module derives the boundaries from exact running byte totals in key order instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tilegrid.llm.cluster import stored
from tilegrid.operators.joins import count_rows_per_key, union_all
from tilegrid.operators.ordering import assign_slice, with_running_totals

SHARD_BYTES = 2**25

# Limits the broadcast shard boundaries to a few megabytes. Past this count, shards grow instead.
MAX_SHARDS = 2**17
MAX_COPIES_PER_RUN = 2**16

_RUN_KEY = ["key", "first_copy"]


def sort_into_shards(
    df: DataFrame, sizes: DataFrame, shard_bytes: int, *then_by: Column
) -> DataFrame:
    """Assign each row a ``shard`` by ``key`` range and return one sorted partition per shard.

    Rows with equal ``key`` and ``then_by`` values must be exact duplicates. Duplicate groups larger
    than a shard are split into runs, and each run is shuffled as a single row. ``first_copy`` is
    the number of a row's duplicates in earlier runs.

    Args:
        sizes: ``key`` and ``n_bytes`` for every input row, including duplicates.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    sizes = stored(count_rows_per_key(sizes, ["key", "n_bytes"]))
    group_bytes = col("n_bytes") * col("n_rows")
    has_duplicates = col("n_rows") > 1
    total_bytes, max_duplicate_bytes = sizes.agg(
        F.sum(group_bytes), F.max(when(has_duplicates, group_bytes))
    ).first()
    target_bytes = max(shard_bytes, (total_bytes or 0) // MAX_SHARDS + 1)
    is_skewed = has_duplicates & (group_bytes > target_bytes)
    rows_per_run = expr(
        f"least(greatest({target_bytes} div n_bytes, 1), {MAX_COPIES_PER_RUN})"
    )
    sizes = sizes.withColumn(
        "per_run", when(is_skewed, rows_per_run).otherwise(col("n_rows"))
    )
    boundaries = _cuts(
        _split_into_runs(sizes).withColumn("n_bytes", group_bytes), target_bytes
    )
    unsplit_rows = df.withColumn("first_copy", lit(0).cast("bigint"))
    if (max_duplicate_bytes or 0) <= target_bytes:
        return _partition_and_sort(unsplit_rows, boundaries, then_by)

    # Safe to broadcast: each skewed key fills a shard, so there are fewer than MAX_SHARDS.
    skewed_keys = broadcast(sizes.filter(is_skewed).drop("n_bytes"))
    runs = union_all(
        unsplit_rows.join(skewed_keys, "key", "anti").withColumn("n_rows", lit(1)),
        _split_into_runs(df.join(skewed_keys, "key").distinct()),
    )
    copies = expr("explode(array_repeat(0, int(n_rows)))")
    return (
        _partition_and_sort(runs, boundaries, then_by)
        .withColumn("n_rows", copies)
        .drop("n_rows")
    )


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest by ``path``, since it is far smaller than the files it lists."""
    return manifest.repartition(max(1, min(manifest.count(), MAX_SHARDS)), "path")


def _split_into_runs(key_counts: DataFrame) -> DataFrame:
    """Split ``n_rows`` into runs of at most ``per_run``, each starting at offset ``first_copy``."""
    runs = key_counts.withColumn(
        "first_copy", expr("explode(sequence(0L, n_rows - 1, per_run))")
    )
    return runs.withColumn("n_rows", expr("least(per_run, n_rows - first_copy)")).drop(
        "per_run"
    )


def _cuts(runs: DataFrame, target_bytes: int) -> DataFrame:
    """Return the shard boundaries: one row with the sorted ``keys`` that start each new shard."""
    return stored(
        with_running_totals(runs, {"end": "n_bytes"}, _RUN_KEY)
        .filter(f"end - n_bytes >= {target_bytes}")
        .groupBy(expr(f"(end - n_bytes) div {target_bytes}"))
        .agg(F.min(struct(*_RUN_KEY)).alias("key"))
        .agg(sort_array(collect_list("key")).alias("keys"))
    )


def _partition_and_sort(
    df: DataFrame, boundaries: DataFrame, then_by: tuple[Column, ...]
) -> DataFrame:
    n_boundaries = boundaries.select(size("keys")).first()[0]
    return (
        assign_slice(
            df.withColumns({"_key": struct(*_RUN_KEY), "_cuts": boundaries.scalar()}),
            n_boundaries,
        )
        .withColumnRenamed("_slice", "shard")
        .repartitionById(n_boundaries + 1, "shard")
        .sortWithinPartitions("shard", *_RUN_KEY, *then_by)
    )
