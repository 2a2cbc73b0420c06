"""Approximate aggregations using fixed-size sketches, for high-cardinality data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import union_all
from tilegrid.operators.ranking import top_values
from tilegrid.sources.scratch import materialize

# A theta sketch keeps the 2**13 smallest hashes (at most 64 KB). It is exact up to that many
# distinct values and accurate to about 1.1% beyond. It depends only on the set of values, not on
# their order.
LOG_SKETCH_SIZE = 13

# With this many counters, a top-k sketch's count error is at most 0.043% of its input rows.
TRACKED_VALUES = 10_000

# Sketches are pre-aggregated into this many groups, so no task receives one from every other task.
MERGE_GROUPS = 256


def build_value_sketches(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Build one mergeable theta ``sketch`` of the distinct values per group."""
    # Sketches skip nulls and empty strings, so every value gets a prefix.
    prefixed_value = concat_ws("", lit("="), "value")
    return df.groupBy(*by).agg(
        theta_sketch_agg(prefixed_value, LOG_SKETCH_SIZE).alias("sketch")
    )


def merge_sketches(sketches: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Merge the sketches of each group into one."""
    return sketches.groupBy(*by).agg(
        theta_union_agg("sketch", LOG_SKETCH_SIZE).alias("sketch")
    )


def estimate_distinct(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's distinct count as ``est_values``, merging sketches in two stages."""
    salted_df = sketches.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
    merged_df = merge_sketches(merge_sketches(salted_df, [*by, "_group"]), by)
    return merged_df.select(*by, theta_sketch_estimate("sketch").alias("est_values"))


def estimate_top_values(df: DataFrame, limit: int) -> DataFrame:
    """Estimate the ``limit`` most frequent values overall, with ``position`` and ``est_count``."""
    approx_counts_df = (
        df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(expr(f"approx_top_k(value, {TRACKED_VALUES}, {TRACKED_VALUES}) AS counts"))
        .selectExpr("inline(counts) AS (value, n_rows)")
        .groupBy("value")
        .agg(expr("sum(n_rows) AS n_rows"))
    )
    top_df = materialize(top_values(approx_counts_df, limit, by=()))
    if top_df.count() < limit:
        # The sketch only reports values whose counts exceed its error bound. All other values are
        # rare enough that any of them can pad the result, with 1 as a reasonable estimate.
        padding_df = (
            df.selectExpr("value", "1L AS n_rows")
            .distinct()
            .orderBy("value")
            .limit(limit)
        )
        top_df = (
            union_all(top_df, padding_df)
            .groupBy("value")
            .agg(expr("max(n_rows) AS n_rows"))
        )
    ranked_df = top_values(top_df, limit, (), "position")
    return ranked_df.selectExpr("position", "value", "n_rows AS est_count")
