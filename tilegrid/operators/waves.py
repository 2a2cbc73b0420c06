"""Linear-time processing of ordered rows whose results depend on earlier rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tilegrid.functions.geometry import get_block_index
from tilegrid.operators.joins import union_all
from tilegrid.sources.scratch import materialize

WaveResolver = Callable[[DataFrame, list[DataFrame]], tuple[DataFrame, DataFrame]]


def resolve_in_waves(
    rows: DataFrame,
    block_size: int,
    resolver: WaveResolver,
    order_col: Column,
    reach: Column,
) -> DataFrame:
    """Partition rows into blocks of ``block_size`` by ``turn`` and resolve them in order.

    The input is materialized once, partitioned by ``block``. Each wave is a batch of the previous
    wave's unresolved rows plus the next few blocks, which are processed in parallel. The wave size
    doubles when at least half of its rows are resolved and halves otherwise. Rows with few
    dependencies therefore finish in a few large waves, while long dependency chains avoid repeated
    scans of pending rows.

    Args:
        resolver: Called with a wave and the earlier results it may depend on. Returns materialized
            results covering at least the wave's first block, and the unresolved rows.
        order_col: A value that increases with ``turn``.
        reach: The minimum ``order_col`` value that a row can depend on.
    """
    rows = rows.withColumn("block", get_block_index("turn", block_size))
    rows = materialize(rows.repartition("block"), partition_by="block")
    n_blocks = (rows.agg(F.max("block")).first()[0] or 0) + 1
    results = []
    pending = []
    n_pending = 0
    start = 0
    wave_size = 1
    while n_pending or start < n_blocks:
        end = start + max(0, wave_size - n_pending // block_size)
        wave = union_all(rows.filter(col("block").between(start, end - 1)), *pending)
        n_rows, min_reach, max_order = wave.agg(
            count("*"), F.min(reach), F.max(order_col)
        ).first()
        resolved, unresolved = resolver(
            wave, [df for last, df in results if n_rows and last >= min_reach]
        )
        if n_rows or n_blocks == 1:
            results.append((max_order, resolved))
        pending = [materialize(unresolved.select(rows.columns))]
        start, n_pending = end, pending[0].count()
        wave_size = (
            min(2 * wave_size, n_blocks)
            if 2 * n_pending <= n_rows
            else max(1, wave_size // 2)
        )
    return union_all(*[df for _, df in results])
