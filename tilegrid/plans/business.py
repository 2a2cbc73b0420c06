"""Queries that chart ordinary business tables, which have no chart ids or dense ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, expr, isnull, lit, regexp_extract

from tilegrid.functions.geometry import Grid
from tilegrid.functions.text import blank_to_null
from tilegrid.operators import items as binding
from tilegrid.operators import ordering
from tilegrid.operators.drawing import draw
from tilegrid.operators.fragments import chart_fragments, concat_fragments
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import count_rows_per_key, lookup, estimate_rows_per_key
from tilegrid.operators.legends import series_legend
from tilegrid.operators.ranking import (
    bucket_others,
    top_values,
    value_counts,
    with_first_id,
)
from tilegrid.options import DEFAULT_OTHERS_LABEL, DEFAULT_SLOTS, ChartOptions
from tilegrid.sources.scratch import materialize
from tilegrid.sources.sql import run_source
from tilegrid.sources.tables import read_table

OLDEST_FIRST = ("o_orderdate", "o_orderkey")
HISTORY_OPTIONS = ChartOptions(
    colors="red,green,blue", square_size=10, per_column=2, escape=False
)

ORDERS_BY_NATION = """
    SELECT o_orderkey + 1 AS key, c_nationkey AS key, :prefix || o_orderkey, o_totalprice
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
"""
ORDER_LINKS = MappingProxyType({"prefix": "/order/"})


def source_query(
    spark: SparkSession,
    folder: str,
    sql: str = ORDERS_BY_NATION,
    args: Mapping[str, Any] = ORDER_LINKS,
    tables: Sequence[str] = ("orders", "customer"),
) -> DataFrame:
    """Map a query's first three columns to id, value and url. Defaults to orders by nation."""
    table_dfs = {name: read_table(spark, folder, name) for name in tables}
    return binding.bind_items(run_source(spark, sql, args, table_dfs))


def bind_items(spark: SparkSession, folder: str) -> DataFrame:
    """Map web pages to the items of one chart, with the host as value and the URL as link."""
    host = regexp_extract("url", "^[^/?#]*//([^/?#]*)", 1)
    pages = read_table(spark, folder, "pages").select(col("page_id") + 1, host, "url")
    return binding.bind_items(pages)


def with_position(spark: SparkSession, folder: str) -> DataFrame:
    """Number all orders 1..N, oldest first, to produce the dense ids that a grid requires."""
    orders = read_table(spark, folder, "orders").select(*OLDEST_FIRST)
    return ordering.with_position(orders, OLDEST_FIRST).select("o_orderkey", "position")


def first_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Map all events to one chart by user, adding the id of each user's first event."""
    events = read_table(spark, folder, "events").selectExpr(
        "event_id + 1", "user_id", "NULL"
    )
    return with_first_id(binding.bind_items(events).drop("url"), by=())


def segment_charts(
    spark: SparkSession, folder: str, n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build one chart of orders per market segment, oldest first and colored by customer nation."""
    nations = read_table(spark, folder, "nation")
    nations = nations.selectExpr("n_nationkey AS c_nationkey", "n_name AS value")
    customers = read_table(spark, folder, "customer").filter("c_mktsegment <> ''")
    customers = customers.join(nations, "c_nationkey", "left").selectExpr(
        "c_custkey AS o_custkey", "c_mktsegment AS chart_id", "value"
    )
    orders = read_table(spark, folder, "orders").select("o_custkey", *OLDEST_FIRST)
    join_keys = ["o_custkey"]
    orders = lookup(
        orders,
        materialize(customers),
        join_keys,
        "inner",
        estimate_rows_per_key(orders, join_keys),
    )
    orders = ordering.materialize_if_large(orders.drop(*join_keys))
    counts = materialize(value_counts(orders))
    items = ordering.with_position(orders, OLDEST_FIRST, CHART_KEY, "id")
    ranked = lookup(
        items, top_values(counts, n_slots), ["chart_id", "value"], sizes=counts
    )
    tiles = bucket_others(ranked, isnull("rank"), lit(DEFAULT_OTHERS_LABEL))
    tiles = tiles.selectExpr(
        "chart_id", "id", "o_orderkey", "value", "rank AS slot", "label"
    )
    return tiles.withColumns(Grid().corner("id"))


def chart_documents(
    spark: SparkSession, folder: str, options: ChartOptions = HISTORY_OPTIONS
) -> DataFrame:
    """Render each customer's order history, colored by priority, as one small HTML string."""
    orders = read_table(spark, folder, "orders").select(
        col("o_custkey").alias("chart_id"),
        blank_to_null("o_orderpriority").alias("value"),
        *OLDEST_FIRST,
    )
    items = ordering.with_position(
        orders.filter("chart_id IS NOT NULL"), OLDEST_FIRST, CHART_KEY, "id"
    )
    items = materialize(
        items.selectExpr("chart_id", "id", "value", "string(NULL) AS url")
    )
    return concat_fragments(
        chart_fragments(draw(items, options), options.escape, substitute=False)
    )


def monthly_brand_charts(
    spark: SparkSession, folder: str, n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build legends for monthly shipment charts, keeping each brand's slot stable across months."""
    shipments = read_table(spark, folder, "lineitem").filter("l_shipdate IS NOT NULL")
    shipments = shipments.selectExpr(
        "trunc(l_shipdate, 'MM') AS month", "l_partkey AS p_partkey"
    )
    brands = read_table(spark, folder, "part").select(
        "p_partkey", blank_to_null("p_brand").alias("value")
    )
    # Pre-aggregate to one row per part and month so that best-selling parts do not skew the join.
    counts = lookup(
        count_rows_per_key(shipments, ["month", "p_partkey"]), brands, ["p_partkey"]
    )
    counts = materialize(
        counts.groupBy("month", "value").agg(expr("sum(n_rows) AS n_rows"))
    )
    return series_legend(counts, "month", n_slots).select(
        date_format("month", "yyyy-MM").alias("chart_month"),
        "position",
        "label",
        "n_rows",
        Grid().width("total").alias("width"),
    )
