"""Rank chart values by first appearance or by frequency, and assign colors to the top values.

Rows are aggregated to one per value before ranking, and the result is joined back. Null is treated
as a regular value. ``by`` names the chart key; pass ``()`` to treat a table as one chart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from tilegrid.functions.markup import label_css_class
from tilegrid.functions.text import ColumnOrName, to_column
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import count_rows_per_key, lookup, salted_lookup
from tilegrid.operators.ordering import (
    Order,
    materialize_if_large,
    top_per_group,
    with_dense_rank,
    with_position,
)
from tilegrid.operators.palettes import max_palette_size
from tilegrid.options import FIRST


def value_counts(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Return one row per value, with its count as ``n_rows``."""
    return count_rows_per_key(df, [*by, "value"])


def value_stats(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Return one row per value, with its count as ``n_rows`` and its minimum id as ``first_id``."""
    return df.groupBy(*by, "value").agg(
        expr("count(*) AS n_rows"), expr("min(id) AS first_id")
    )


def frequency_order() -> Order:
    """Return sort keys for descending count, breaking ties by value (bytewise, nulls last)."""
    return [-col("n_rows"), "value"]


def most_frequent_value(
    value: ColumnOrName = "value", count: ColumnOrName = "n_rows"
) -> Column:
    """Aggregate value counts to the value that ranks first in :func:`frequency_order`."""
    value = to_column(value)
    return F.min(struct(-to_column(count), isnull(value), value.alias("value")))[
        "value"
    ]


def top_values(
    counts_df: DataFrame, limit: int, by: Sequence[str] = CHART_KEY, name: str = "rank"
) -> DataFrame:
    """Return the ``limit`` most frequent values per group, with their ranks."""
    return top_per_group(counts_df, limit, frequency_order(), by, name)


def rank_mode_order() -> Order:
    """Return sort keys that order value statistics according to each row's ``rank_mode``."""
    is_first_mode = col("rank_mode") == FIRST
    return [when(is_first_mode, col("first_id")).otherwise(-col("n_rows")), "value"]


def top_values_by_rank_mode(stats_df: DataFrame, limit: int) -> DataFrame:
    """Return each chart's top ``limit`` item values, ranked by :func:`rank_mode_order`."""
    return top_per_group(stats_df, limit, rank_mode_order(), CHART_KEY)


def rank_by_mode(stats_df: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Add ``rank`` to value statistics according to each row's ``rank_mode``.

    Args:
        unique_ids: Whether the statistics come from items, whose ids are unique. If not, values may
            have the same minimum id and share a rank, which requires an extra join.
    """
    if unique_ids:
        return with_position(stats_df, rank_mode_order(), CHART_KEY, "rank")
    tiebreaker = when(col("rank_mode") != FIRST, col("value"))
    return with_dense_rank(stats_df, [rank_mode_order()[0], tiebreaker], CHART_KEY)


def with_color(
    ranked_df: DataFrame, slots_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``color`` whose slot equals the row's ``rank``, or null if there is no such slot.

    Columns of ``slots_df`` other than ``slot`` and ``color`` identify the palette and are used as
    join keys, so they must also be in ``ranked_df``. With ``how="inner"``, rows whose rank exceeds
    the palette size are dropped.
    """
    palette_df = slots_df.withColumnRenamed("slot", "rank")
    return salted_lookup(ranked_df, palette_df, palette_df.drop("color").columns, how)


def join_values_to_rows(
    df: DataFrame,
    values_df: DataFrame,
    by: Sequence[str] = CHART_KEY,
    how: str = "left",
) -> DataFrame:
    """Join per-value columns back to the source rows, salting skewed values."""
    return salted_lookup(df, values_df, [*by, "value"], how)


def with_value_count(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Add ``value_count``, the number of rows with the same value."""
    counts_df = value_counts(df, by).withColumnRenamed("n_rows", "value_count")
    return join_values_to_rows(df, counts_df, by)


def with_first_id(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Add ``first_id``, the minimum id among rows with the same value."""
    return join_values_to_rows(df, value_stats(df, by).drop("n_rows"), by)


def with_frequency_rank(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Add ``value_count`` and the value's frequency ``rank``. No two values share a rank."""
    ranked_df = with_position(
        materialize_if_large(value_counts(df, by)), frequency_order(), by, "rank"
    )
    return join_values_to_rows(
        df, ranked_df.withColumnRenamed("n_rows", "value_count"), by
    )


def with_first_rank(df: DataFrame, by: Sequence[str] = CHART_KEY) -> DataFrame:
    """Add ``first_id`` and its dense ``rank``. Values with the same ``first_id`` share a rank."""
    return join_values_to_rows(
        df, with_dense_rank(_first_ids(df, by), ["first_id"], by), by
    )


def with_top_rank(
    df: DataFrame, limit: int, by: Sequence[str] = CHART_KEY
) -> DataFrame:
    """Add the value's frequency ``rank``, or null if the rank exceeds ``limit``."""
    top_df = top_values(value_counts(df, by), limit, by).drop("n_rows")
    # For a single chart the lookup table has at most ``limit`` rows, so broadcast it.
    return (
        join_values_to_rows(df, top_df, by)
        if by
        else lookup(df, broadcast(top_df), ["value"])
    )


def assign_first(
    df: DataFrame, slots_df: DataFrame, by: Sequence[str] = CHART_KEY
) -> DataFrame:
    """Assign a ``rank`` and slot ``color`` to the values that appear first, keeping all rows."""
    values_df = _first_ids(df, by)
    join_keys = [*by, "first_id"]
    limit = max_palette_size(slots_df, "slot")
    earliest_df = top_per_group(
        values_df.select(join_keys).distinct(), limit, ["first_id"], by
    )
    colored_df = salted_lookup(
        values_df, with_color(earliest_df, slots_df, "inner"), join_keys, "inner"
    )
    colored_df = colored_df.select(*by, "value", "rank", "color")
    return _nullify_if_id_missing(
        join_values_to_rows(df, colored_df, by), "rank", "color"
    )


def assign_colors_by_frequency(
    df: DataFrame, palette: Sequence[str], by: Sequence[str] = CHART_KEY
) -> DataFrame:
    """Assign a ``rank`` and slot ``color`` to the most frequent values, keeping all rows."""
    color = try_element_at(lit(list(palette)).cast("array<string>"), "rank")
    colored_df = with_top_rank(df, len(palette), by).withColumn("color", color)
    return _nullify_if_id_missing(colored_df, "rank", "color")


def bucket_others(
    df: DataFrame, is_other: Column, others_label: ColumnOrName
) -> DataFrame:
    """Add ``is_other``, the row's legend ``label``, and its ``css_class``."""
    label = when(is_other, to_column(others_label)).otherwise(col("value"))
    labeled_df = df.withColumns({"is_other": is_other, "label": label})
    return labeled_df.withColumn("css_class", label_css_class("label"))


def _first_ids(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return materialize_if_large(value_stats(df, by).drop("n_rows"))


def _nullify_if_id_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to null where ``id`` is null. Such rows are counted but not rendered."""
    return df.withColumns(
        {name: expr(f"IF(id IS NULL, NULL, {name})") for name in columns}
    )
