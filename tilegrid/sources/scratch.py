"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tilegrid.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    if scope := _scope.get():
        scope.callback(folder.discard)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block on exit. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, using ``spark`` if given.

    This truncates the lineage and avoids recomputing a DataFrame that is read several times.
    Parquet also enables column pruning and gives the planner accurate size statistics.
    """
    spark = spark or frame.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate scratch folders."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        frame = build()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def max_source_bytes(frame: DataFrame) -> int:
    """Return the size of a DataFrame's largest source, or a very large value if it is unknown."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )
