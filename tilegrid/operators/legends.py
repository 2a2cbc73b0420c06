"""Build chart legends and track color assignments across charts and over time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    get,
    isnotnull,
    lit,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import lookup, salted_lookup, union_all
from tilegrid.operators.ordering import materialize_if_large, top_per_group
from tilegrid.operators.ranking import (
    frequency_order,
    rank_mode_order,
    rank_by_mode,
    top_values,
    value_counts,
    value_stats,
    with_color,
)
from tilegrid.options import DEFAULT_OTHERS_LABEL
from tilegrid.sources.scratch import materialize

# Entry-level legend columns. Any other columns are chart-level attributes.
ENTRY_COLUMNS = ("position", "label", "color", "is_other", "rank", "n_rows")

_ROWS_PER_BATCH = 10_000


def assign_value_colors(
    df: DataFrame, styles_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Assign a ``rank`` and ``color`` to every value of the charts in ``styles_df``.

    In charts ranked by first appearance, values with the same minimum id share a rank.

    Args:
        styles_df: One row per chart, with its ``rank_mode`` and its palette key in ``slots_df``.
    """
    stats_df = materialize_if_large(
        salted_lookup(value_stats(df), styles_df, CHART_KEY, "inner", like=df)
    )
    return with_color(rank_by_mode(stats_df, unique_ids=False), slots_df)


def stats_with_totals(df: DataFrame) -> DataFrame:
    """Return :func:`counts_with_totals` plus the minimum id as ``first_id``."""
    return counts_with_totals(df, expr("min(id) AS first_id"))


def stats_with_styles(df: DataFrame, styles_df: DataFrame) -> DataFrame:
    """Inner join :func:`stats_with_totals` to the chart styles in ``styles_df``."""
    return salted_lookup(stats_with_totals(df), styles_df, CHART_KEY, "inner", like=df)


def legend_entries(
    stats_df: DataFrame, slots_df: DataFrame, max_slots: int
) -> DataFrame:
    """Build each chart's legend: one entry per colored value, followed by an "others" entry.

    Only values that can get a slot are ranked. The "others" count is the chart total minus the
    colored counts. Its entry follows the last palette slot and is included even if its count is 0.

    Args:
        stats_df: The output of :func:`stats_with_totals`, joined to the chart style columns.
        max_slots: The size of the largest palette among those charts.

    Returns:
        ``ENTRY_COLUMNS`` and the style columns. The "others" entry has a null ``rank`` and holds
        the chart's ``n_items``.
    """
    style_columns = stats_df.drop("value", "is_total", "n_rows", "first_id").columns
    top_df = top_per_group(
        stats_df, max_slots + 1, [~col("is_total"), *rank_mode_order()], CHART_KEY
    )
    top_df = top_df.withColumn("rank", col("rank") - 1).where("rank <= n_slots")
    return (
        with_color(top_df, slots_df)
        .where("is_total OR color IS NOT NULL")
        .withColumn(
            "is_other", expr("explode(IF(is_total, array(true), array(true, false)))")
        )
        .withColumns(
            {
                "position": expr("IF(is_other, n_slots + 1, rank)"),
                "label": expr("IF(is_other, others_label, value)"),
                "color": expr("IF(is_other, others_color, color)"),
                "rank": expr("IF(is_other, NULL, rank)"),
                "n_rows": expr("IF(is_other AND NOT is_total, -n_rows, n_rows)"),
            }
        )
        .groupBy(*style_columns, *ENTRY_COLUMNS[:-1])
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(IF(is_total, n_rows, NULL)) AS n_items"),
        )
    )


def counts_with_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count ``n_rows`` per chart and value, plus a total row per chart flagged by ``is_total``."""
    return df.groupingSets(
        [["chart_id", "value"], ["chart_id"]], "chart_id", "value"
    ).agg(
        expr("grouping(value) = 1 AS is_total"), expr("count(*) AS n_rows"), *extra_aggs
    )


def frequency_legend(counts_df: DataFrame, n_slots: int) -> DataFrame:
    """Build a legend of each chart's most frequent values plus an "others" entry.

    ``counts_df`` comes from :func:`counts_with_totals`. The "others" count is derived from the
    total, so values that cannot get a slot may be omitted. Each entry has ``position``, ``label``,
    ``is_other``, ``n_rows`` and the chart's ``total``.
    """
    order = [~col("is_total"), *frequency_order()]
    top_df = top_per_group(counts_df, n_slots + 1, order, CHART_KEY)
    over_chart = "OVER (PARTITION BY chart_id)"
    return top_df.selectExpr(
        "chart_id",
        f"IF(is_total, {n_slots + 1}, rank - 1) AS position",
        f"IF(is_total, '{DEFAULT_OTHERS_LABEL}', value) AS label",
        "is_total AS is_other",
        f"IF(is_total, n_rows - sum(IF(is_total, 0, n_rows)) {over_chart}, n_rows) AS n_rows",
        f"max(n_rows) {over_chart} AS total",
    )


def shared_legend(
    df: DataFrame, groups_df: DataFrame, group_col: str, n_slots: int
) -> DataFrame:
    """Return each value's slot in its chart's legend and in the legend shared by the chart's group.

    ``groups_df`` maps ``chart_id`` to ``group_col``. Values with neither slot are excluded.
    """
    counts_df = materialize(
        salted_lookup(value_counts(df), groups_df, CHART_KEY, "inner", like=df)
    )
    group_counts_df = counts_df.groupBy(group_col, "value").agg(
        expr("sum(n_rows) AS n_rows")
    )
    shared_df = top_values(group_counts_df, n_slots, [group_col], "shared_slot").drop(
        "n_rows"
    )
    return (
        union_all(
            salted_lookup(counts_df, shared_df, [group_col, "value"], "inner"),
            top_values(counts_df, n_slots, name="own_slot"),
        )
        .groupBy(group_col, "chart_id", "value", "n_rows")
        .agg(expr("max(shared_slot) AS shared_slot"), expr("max(own_slot) AS own_slot"))
        .select(group_col, "chart_id", "value", "shared_slot", "own_slot", "n_rows")
    )


def series_legend(counts_df: DataFrame, chart_col: str, n_slots: int) -> DataFrame:
    """Build one frequency legend for a series of charts, with per-chart counts for every entry.

    ``counts_df`` has ``n_rows`` per ``chart_col`` and value. Each chart gets its ``total`` and
    every ``position`` and ``label``, including those for which it has no rows.
    """
    series_counts_df = counts_df.groupBy("value").agg(expr("sum(n_rows) AS n_rows"))
    entries_df = top_values(series_counts_df, n_slots, (), "position").drop("n_rows")
    others_position = n_slots + 1
    # Zero-fill so that every chart has a row for every position.
    zeros_df = counts_df.select(chart_col).distinct()
    zeros_df = zeros_df.selectExpr(
        chart_col,
        f"explode(sequence(1, {others_position})) AS position",
        "0L AS n_rows",
    )
    entry_counts_df = (
        union_all(
            lookup(counts_df, entries_df, ["value"]).fillna(
                {"position": others_position}
            ),
            zeros_df,
        )
        .groupBy(chart_col, "position")
        .agg(expr("sum(n_rows) AS n_rows"))
        .withColumn("total", F.sum("n_rows").over(Window.partitionBy(chart_col)))
    )
    return (
        lookup(
            entry_counts_df, entries_df.withColumn("_taken", lit(True)), ["position"]
        )
        .where(f"_taken OR position = {others_position}")
        .withColumn("label", expr(f"IF(_taken, value, '{DEFAULT_OTHERS_LABEL}')"))
        .select(chart_col, "position", "label", "n_rows", "total")
    )


def legend_history(df: DataFrame, date_col: str, n_slots: int) -> DataFrame:
    """Return an end-of-day snapshot of each chart's frequency legend for every day with new rows.

    Cumulative counts never decrease, so each day's legend depends only on the previous legend and
    the top values updated that day. The sequential step therefore processes at most ``n_slots``
    rows per chart and calendar day, instead of every value on every day.
    """
    running_window = Window.partitionBy("chart_id", "value").orderBy(date_col)
    daily_counts_df = value_counts(df, ["chart_id", date_col])
    cumulative_df = daily_counts_df.withColumn(
        "n_rows", F.sum("n_rows").over(running_window)
    )
    top_df = top_values(
        cumulative_df, n_slots, ["chart_id", date_col], "position"
    ).select(
        "chart_id", unix_date(date_col).alias(date_col), "position", "value", "n_rows"
    )
    schema = top_df.withColumn("previous_position", lit(None).cast("int")).schema
    accumulate = partial(
        _accumulate_daily_legends, n_slots=n_slots, schema=to_arrow_schema(schema)
    )
    history_df = (
        top_df.repartition(*CHART_KEY)
        .sortWithinPartitions(*CHART_KEY, date_col)
        .mapInArrow(accumulate, schema)
    )
    return history_df.withColumn(date_col, date_from_unix_date(date_col))


def carry_over_slots(
    old_counts_df: DataFrame, new_counts_df: DataFrame, n_slots: int
) -> DataFrame:
    """Rank updated value counts, preserving the slots of values that remain in the legend.

    New values take the lowest free slots in rank order. Returns one row per value in either
    legend, with ``old_slot``, ``new_rank`` and ``new_slot``.
    """
    combined_df = union_all(
        top_values(old_counts_df, n_slots, name="old_slot"),
        top_values(new_counts_df, n_slots, name="new_rank"),
    )
    values_df = (
        combined_df.repartition("chart_id")
        .groupBy("chart_id", "value")
        .agg(expr("max(old_slot) AS old_slot"), expr("max(new_rank) AS new_rank"))
    )
    chart_window = Window.partitionBy("chart_id")
    retained_slots = expr("collect_list(IF(new_rank IS NULL, NULL, old_slot))").over(
        chart_window
    )
    free_slots = array_except(expr(f"sequence(1, {n_slots})"), retained_slots)
    preceding_window = chart_window.orderBy("new_rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    free_slot_index = (
        expr("count_if(old_slot IS NULL)").over(preceding_window).cast("int")
    )
    slot = coalesce("old_slot", get(free_slots, free_slot_index))
    return values_df.withColumn("new_slot", when(isnotnull("new_rank"), slot))


def _accumulate_daily_legends(
    batches: Iterable[pa.RecordBatch], n_slots: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream daily legends from each day's top values, keeping only the current legend as state.

    The input must be sorted by chart and day.
    """

    def generate_entries(top_rows: Iterable[tuple]) -> Iterator[tuple]:
        for chart_id, chart_rows in groupby(top_rows, itemgetter(0)):
            legend = {}
            for day, day_rows in groupby(chart_rows, itemgetter(1)):
                previous_positions = {
                    value: position for position, value in enumerate(legend, 1)
                }
                counts = legend | {value: n_rows for *_, value, n_rows in day_rows}
                ranked = sorted(
                    (-n_rows, value is None, value) for value, n_rows in counts.items()
                )
                legend = {value: counts[value] for *_, value in ranked[:n_slots]}
                for position, (value, n_rows) in enumerate(legend.items(), 1):
                    yield chart_id, day, position, value, n_rows, previous_positions.get(
                        value
                    )

    column_batches = (
        [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns] for b in batches
    )
    rows = generate_entries(
        row for batch in column_batches for row in zip(*batch, strict=True)
    )
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch, strict=True)], schema=schema
        )
