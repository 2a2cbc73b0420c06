"""Assign each value a palette slot that is consistent across all charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, xxhash64

from tilegrid.operators.graphs import assign_slots_greedily
from tilegrid.operators.joins import count_rows_per_key, lookup
from tilegrid.operators.ranking import top_values, value_counts
from tilegrid.sources.scratch import materialize


def assign_stable_slots(rows: DataFrame, legend_size: int) -> DataFrame:
    """Assign each frequency legend value a ``slot`` that is unique in every legend it appears in.

    Uses greedy graph coloring, where values that share a legend are neighbors. Each value gets the
    lowest available slot, in descending order of legend count. With this ordering, even a value
    that appears in every legend depends on few earlier neighbors.

    Returns:
        Columns ``value``, ``n_charts`` (its legend count), ``n_neighbors`` and ``slot``.
    """
    legends = top_values(value_counts(rows.filter("value IS NOT NULL")), legend_size)
    legends = materialize(legends.selectExpr("chart_id", "value AS node"))
    nodes = count_rows_per_key(legends, ["node"])
    order_by = [-col("n_rows"), xxhash64("node"), "node"]

    window = (
        Window.partitionBy("chart_id")
        .orderBy(*order_by)
        .rowsBetween(1 - legend_size, -1)
    )
    edges = materialize(
        lookup(legends, nodes, ["node"], sizes=nodes)
        .withColumn("earlier", collect_list("node").over(window))
        .selectExpr("node", "explode(earlier) AS earlier")
        .distinct()
    )
    endpoints = edges.selectExpr("explode(array(node, earlier)) AS node")
    degrees = count_rows_per_key(endpoints, ["node"]).toDF("node", "n_neighbors")
    return (
        nodes.join(degrees, "node", "left")
        .join(assign_slots_greedily(nodes, edges, order_by), "node")
        .selectExpr(
            "node AS value",
            "n_rows AS n_charts",
            "coalesce(n_neighbors, 0) AS n_neighbors",
            "slot",
        )
    )
