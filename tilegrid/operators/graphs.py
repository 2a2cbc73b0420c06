"""Connected components and greedy graph coloring on edge-list DataFrames."""

from __future__ import annotations

from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tilegrid.operators.joins import (
    count_rows_per_key,
    lookup,
    salted_lookup,
    union_all,
)
from tilegrid.operators.ordering import Order, with_running_totals
from tilegrid.operators.waves import resolve_in_waves
from tilegrid.sources.scratch import materialize

# Each block must fit in the memory of a single Python worker.
EDGES_PER_BLOCK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative node of its ``component``.

    Each iteration contracts every node into the neighbor with the smallest hash. This shrinks any
    graph by a constant fraction, so even a single long chain converges in O(log n) iterations.
    """
    contractions = []
    edges = materialize(edges.toDF("a", "b"))
    while not contractions or not edges.isEmpty():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        priorities = [
            f"struct(xxhash64({len(contractions)}, {col}) AS draw, {col} AS node)"
            for col in "ab"
        ]
        representative = expr(f"min(least({', '.join(priorities)})).node AS component")
        contractions.append(
            materialize(
                symmetric_edges.groupBy(F.col("a").alias("node")).agg(representative)
            )
        )
        contracted = relabel(
            relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        ).filter("a <> b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = relabel(contraction, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labeled = salted_lookup(df, components.toDF(column, "_label"), [column])
    return labeled.withColumn(column, coalesce("_label", column)).drop("_label")


def assign_slots_greedily(
    nodes: DataFrame, edges: DataFrame, order: Order
) -> DataFrame:
    """Assign each ``node``, in order, the lowest ``slot`` not used by any earlier neighbor.

    The ordered nodes are split into blocks with a bounded number of edges. In each wave, a block
    resolves the nodes with no pending dependency on another block. With random tie-breaking, a wave
    grows to roughly the node count divided by the mean degree, so the number of waves scales with
    degree rather than graph size. The result does not depend on the block size.

    Args:
        edges: Distinct pairs of a ``node`` and a neighbor that is ``earlier`` in ``order``.
    """
    weighted_nodes = lookup(
        nodes, count_rows_per_key(edges, ["node"]).toDF("node", "_work"), ["node"]
    )
    weighted_nodes = materialize(
        weighted_nodes.withColumn("_work", expr("coalesce(_work, 1)"))
    )
    node_offsets = with_running_totals(weighted_nodes, {"turn": "_work"}, order).select(
        "node", "turn"
    )
    schema = nodes.selectExpr("node", "int(NULL) AS slot").schema

    def resolve_wave(
        wave: DataFrame, prior_results: list[DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        enriched = wave.withColumn("taken", lit(None).cast("int"))
        if prior_results:
            assigned_slots = union_all(*prior_results).toDF("earlier", "taken")
            enriched = salted_lookup(wave, assigned_slots, ["earlier"])
        slots = materialize(
            enriched.groupBy("block").applyInArrow(_assign_block_slots, schema)
        )
        return slots, lookup(wave, slots, ["node"], "anti")

    pending = node_offsets.join(edges, "node", "left")
    return resolve_in_waves(
        pending, EDGES_PER_BLOCK, resolve_wave, F.col("turn"), reach=lit(0)
    )


def _assign_block_slots(block: pa.Table) -> pa.Table:
    """Assign slots to nodes whose earlier neighbors are all resolved, previously or in this block."""
    edges = block.sort_by("turn").select(["node", "earlier", "taken"]).to_pydict()
    slots = {}
    for node, node_edges in groupby(
        zip(*edges.values(), strict=True), key=itemgetter(0)
    ):
        used_slots = {
            slot or slots.get(neighbor)
            for _, neighbor, slot in node_edges
            if neighbor is not None
        }
        if None not in used_slots:
            slots[node] = next(slot for slot in count(1) if slot not in used_slots)
    schema = pa.schema({"node": block["node"].type, "slot": pa.int32()})
    return pa.table([list(slots), list(slots.values())], schema=schema)
