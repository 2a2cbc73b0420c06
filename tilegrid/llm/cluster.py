"""Helpers for broadcasting models and materializing intermediate tables to shared storage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from tilegrid.session import default_settings
from tilegrid.sources.scratch import materialize, materialize_and_clean_up

T = TypeVar("T")

ROWS_PER_FETCH = 2**18

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks process small chunks anyway, and each batch is held in both JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame under ``spark.checkpoint.dir``, free its shuffle files, and read it again."""
    with default_settings(frame.sparkSession, _WRITE_SETTINGS):
        return materialize(frame)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` like :func:`stored` and drop its intermediate tables."""
    with default_settings(spark, _WRITE_SETTINGS):
        return materialize_and_clean_up(spark, build)


def fetch_in_slices(
    table_df: DataFrame,
    n_rows: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[list[np.ndarray]]:
    """Collect a materialized table as batches of NumPy columns, sliced by the low bits of ``key``.

    Results are copied several times during transfer to Python, so only one slice is collected at
    a time.

    Args:
        n_rows: Estimated total number of rows to collect.
        transform: Spark transformation applied to each slice before it is collected.
    """
    n_slices = 2 ** (max(n_rows - 1, 0) // ROWS_PER_FETCH).bit_length()
    for index in range(n_slices):
        for batch in (
            transform(table_df.filter(pmod("key", n_slices) == index))
            .toArrow()
            .to_batches()
        ):
            yield [np.asarray(column) for column in batch.columns]


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size with its code, which need not be installed on executors.

    Each Python worker deserializes it once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
