"""Row numbers, ranks and running totals within groups of any size.

A standard window sorts each group in a single task. This module samples the sort keys first, then
range-partitions any group too large for one partition into slices, using the sampled keys as
boundaries. The window runs on the slices in parallel, and a small lookup table gives each slice the
aggregate of the preceding ones. Sampling only determines the boundaries; the results are exact.

Boundaries are collected before the main plan is built, so they are stable across task retries. The
input is scanned up to three times, twice for its keys only. It must be deterministic and should be
cheap to read; pass expensive inputs through :func:`materialize_if_large`.

Sorting is always ascending with nulls last, and strings compare bytewise. Negate a numeric key to
sort descending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    isnull,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
)

from tilegrid.functions.text import ColumnOrName, to_column
from tilegrid.operators.joins import lookup
from tilegrid.sources.scratch import materialize, max_source_bytes

# One in this many keys is a boundary candidate. Many slices per partition balance partition sizes.
ROWS_PER_SAMPLE = 2048
CUTS_PER_PARTITION = 32

# Together these limit the broadcast of all boundaries to about 64 MB.
MAX_BOUNDARIES = 2**18 - 1
BYTES_PER_BOUNDARY = 256

# Inputs below this size are not worth slicing: Spark scans them in a single task anyway.
SMALL_INPUT_BYTES = 2**21

Order = Sequence[ColumnOrName]


def top_per_group(
    df: DataFrame, limit: int, order: Order, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and number them from 1.

    Spark pushes a small limit below the shuffle, so a group's task receives at most ``limit`` rows
    from each input partition. Larger limits fall back to slicing.
    """
    pushdown_limit = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(pushdown_limit):
        numbered_df = with_position(materialize_if_large(df), order, by, name).filter(
            col(name) <= limit
        )
        return numbered_df.withColumn(name, col(name).cast("int"))
    if not by:
        df = df.orderBy(*_ascending(order)).limit(limit)
    window = Window.partitionBy(*by).orderBy(*_ascending(order))
    return df.withColumn(name, row_number().over(window)).filter(col(name) <= limit)


def with_position(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Number the rows of each group 1..N. ``order`` must be unique within each group."""
    sliced_df, window = _slice(df, order, by, F.sum, {name: 1})
    position = coalesce(name, lit(0).cast("bigint")) + row_number().over(window)
    return sliced_df.withColumn(name, position).drop("_slice")


def with_dense_rank(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Rank the rows of each group from 1 without gaps. Tied rows share a rank."""
    if _find_slice_boundaries(df, [*order, *df.columns], by) is None:
        window = Window.partitionBy(*by).orderBy(*_ascending(order))
        return df.withColumn(name, dense_rank().over(window).cast("bigint"))
    sort_keys = {f"_order_{index}": to_column(key) for index, key in enumerate(order)}
    keyed_df = df.withColumns(sort_keys)
    ranks_df = with_position(
        keyed_df.select(*by, *sort_keys).distinct(), list(sort_keys), by, name
    )
    return lookup(keyed_df, ranks_df, [*by, *sort_keys]).drop(*sort_keys)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, ColumnOrName | int],
    order: Order,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each name and value in ``totals``.

    ``order`` must be unique within each group.
    """
    sliced_df, window = _slice(df, order, by, F.sum, totals)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        name: coalesce(name, lit(0)) + F.sum(to_column(value)).over(running_window)
        for name, value in totals.items()
    }
    return sliced_df.withColumns(running_totals).drop("_slice")


def with_previous(
    df: DataFrame, column: str, by: Sequence[str] = (), name: str = "previous"
) -> DataFrame:
    """Add the lag of ``column`` in ascending order. Its values must be unique within each group."""
    sliced_df, window = _slice(df, [column], by, F.max, {name: column})
    return sliced_df.withColumn(name, coalesce(lag(column).over(window), name)).drop(
        "_slice"
    )


def number_rows(
    parquet_df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group 1..N, allowing ties and duplicates.

    The remaining columns break ties, and duplicate rows get consecutive numbers. The file row index
    lets slice boundaries fall between duplicates, so ``parquet_df`` must be a plain selection from
    Parquet files, such as a table or a materialized DataFrame.
    """
    tiebreakers = [
        column for column in parquet_df.columns if column not in (*by, *order)
    ]
    indexed_df = parquet_df.withColumn("_place", col("_metadata.row_index"))
    return with_position(indexed_df, [*order, *tiebreakers, "_place"], by, name).drop(
        "_place"
    )


def balanced_range_filters(
    df: DataFrame, key: ColumnOrName, n_ranges: int
) -> list[Column]:
    """Return filters that split a non-null numeric key into contiguous ranges of similar row count.

    Equal keys fall in the same range, so there may be fewer ranges than requested. There are at
    least two if ``n_ranges`` is at least 2 and the keys are not all equal.
    """
    key = to_column(key)
    quantiles = [index / n_ranges for index in range(1, n_ranges + 1)]
    approx_quantiles = percentile_approx(key, quantiles, 100 * n_ranges)
    range_ends, min_key, max_key = df.agg(
        approx_quantiles, F.min(key), F.max(key)
    ).first()
    if min_key == max_key:
        return [lit(True)]
    bounds = sorted({max(min_key, min(end, max_key - 1)) for end in range_ends[:-1]})
    upper_bound_filters = [lit(False), *[key <= bound for bound in bounds], lit(True)]
    return [~lower & upper for lower, upper in pairwise(upper_bound_filters)]


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame if it is large enough for its groups to be sliced."""
    return df if max_source_bytes(df) < SMALL_INPUT_BYTES else materialize(df)


def assign_slice(df: DataFrame, n_boundaries: int) -> DataFrame:
    """Replace ``_key`` and the sorted boundary array ``_cuts`` with a ``_slice`` index.

    The index is the number of boundaries less than or equal to the key. It is found by a binary
    search over at most ``n_boundaries`` boundaries, unrolled for code generation.
    """
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(n_boundaries.bit_length())):
        step = f"IF(get(_cuts, _slice + {2**bit - 1}) <= _key, {2**bit}, 0)"
        df = df.withColumn("_slice", expr(f"_slice + {step}"))
    # Spark traces a join key's lineage through the search steps, and each step doubles the cost.
    # The explode acts as a barrier, because tracing stops at a generator.
    return df.drop("_cuts", "_key").withColumn("_slice", explode(array("_slice")))


def _ascending(order: Order) -> list[Column]:
    return [asc_nulls_last(key) for key in order]


def _slice(
    df: DataFrame,
    order: Order,
    by: Sequence[str],
    agg_func: Callable[[ColumnOrName], Column],
    agg_inputs: Mapping[str, ColumnOrName | int],
) -> tuple[DataFrame, WindowSpec]:
    """Add ``_slice`` and, for each entry in ``agg_inputs``, its aggregate over preceding slices.

    Returns the DataFrame and the window that orders rows within a slice. Both broadcasts are
    bounded for any input: there are at most ``MAX_BOUNDARIES`` boundaries, and at most two prefix
    aggregate rows per boundary.
    """
    boundaries = _find_slice_boundaries(df, order, by)
    if boundaries is None:
        unsliced_df = df.withColumns(dict.fromkeys(agg_inputs, lit(None)))
        return unsliced_df, Window.partitionBy(*by).orderBy(*_ascending(order))

    keyed_df = df.withColumn("_key", _sort_key(order))
    schema = keyed_df.select(*by, array("_key").alias("_cuts")).schema
    boundaries_df = df.sparkSession.createDataFrame(boundaries, schema)
    n_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()

    def with_slice_index(how: str) -> DataFrame:
        if by:
            return assign_slice(
                lookup(keyed_df, broadcast(boundaries_df), by, how), n_boundaries
            )
        return assign_slice(
            keyed_df.withColumn("_cuts", boundaries_df.scalar()), n_boundaries
        )

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs_df = (
        with_slice_index("inner")
        .groupBy(*by, "_slice")
        .agg(
            *[
                agg_func(to_column(value)).alias(name)
                for name, value in agg_inputs.items()
            ]
        )
        .withColumns(
            {name: agg_func(name).over(preceding_window) for name in agg_inputs}
        )
    )
    sliced_df = lookup(
        with_slice_index("left"), broadcast(prefix_aggs_df), [*by, "_slice"]
    )
    return sliced_df, Window.partitionBy(*by, "_slice").orderBy(*_ascending(order))


def _find_slice_boundaries(
    df: DataFrame, order: Order, by: Sequence[str]
) -> pa.Table | None:
    """Return sorted boundaries (``_cuts``) for each group that needs slicing, or None if none do.

    The sample has a fixed size, and each group contributes proportionally. A group with more than
    one partition's share of the samples is split at its sampled keys, as is an ungrouped table.
    Long keys are downsampled in proportion to their length, which also bounds the size in bytes.
    """
    if by and max_source_bytes(df) < SMALL_INPUT_BYTES:
        return None
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_boundaries = min(CUTS_PER_PARTITION * n_partitions - 1, MAX_BOUNDARIES)
    is_boundary = f"pmod(hash(_draw), octet_length(string(_key)) div {BYTES_PER_BOUNDARY} + 1) = 0"
    samples_df = (
        df.select(*by, _sort_key(order).alias("_key"))
        .withColumn("_draw", xxhash64(*by, "_key"))
        .filter(f"_draw % {ROWS_PER_SAMPLE} = 0")
        .groupBy(expr(f"pmod(_draw >> 32, {n_boundaries})"))
        .agg(F.min(struct("_draw", *by, "_key")).alias("_pick"))
        .select("_pick.*")
        .groupBy(*by)
        .agg(
            expr("count(*) AS _draws"),
            expr(f"sort_array(collect_list(IF({is_boundary}, _key, NULL))) AS _cuts"),
        )
    )
    split_threshold = n_boundaries // n_partitions if by else 0
    boundaries = (
        samples_df.filter(col("_draws") > split_threshold).drop("_draws").toArrow()
    )
    return boundaries if boundaries.num_rows else None


def _sort_key(order: Order) -> Column:
    """Build a composite sort key for ``order``.

    Structs sort nulls first, so each key is preceded by an is-null flag to sort them last.
    """
    fields = [field for key in order for field in (isnull(key), to_column(key))]
    return struct(*[field.alias(f"_{index}") for index, field in enumerate(fields)])
