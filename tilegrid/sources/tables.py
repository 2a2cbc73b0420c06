"""Input table schemas and readers.

An explicit schema avoids reading file footers at planning time, and makes a column type change
raise an error instead of silently altering the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from tilegrid.functions.text import blank_to_null

SCHEMAS = {
    "charts": (
        "chart_id BIGINT, dashboard_id BIGINT, chart_name STRING, palette_source STRING, "
        "color_list STRING, others_color STRING, color_set_name STRING, ranking STRING, "
        "square_size STRING, per_column STRING, others_label STRING, no_data_message STRING"
    ),
    "chart_rows": (
        "chart_id BIGINT, id BIGINT, value STRING, url STRING, "
        "created_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "source_rows": "row_id BIGINT, chart_id BIGINT, cells ARRAY<STRING>",
    "row_changes": (
        "change_id BIGINT, chart_id BIGINT, id BIGINT, op STRING, value STRING, url STRING, "
        "changed_at TIMESTAMP_NTZ"
    ),
    "color_sets": "color_set_id BIGINT, color_set_name STRING, others_color STRING",
    "colors": "color_id BIGINT, hex_value STRING, color_set_id BIGINT",
    "palette_uploads": (
        "line_id BIGINT, color_set_name STRING, color_position INT, hex_value STRING, "
        "others_color STRING"
    ),
    "set_inserts": (
        "insert_id BIGINT, color_set_id BIGINT, color_set_name STRING, others_color STRING"
    ),
    "color_inserts": "insert_id BIGINT, color_id BIGINT, hex_value STRING, color_set_id BIGINT",
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "pages": "page_id BIGINT, url STRING, html STRING",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder) without transformations."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def compute_table_digest(table: DataFrame) -> str:
    """Return a checksum of a table's contents, independent of row order and file layout."""
    fields = [field for name in table.columns for field in (isnull(name), col(name))]
    n_rows, total = table.agg(
        count("*"), F.sum(xxhash64(*fields).cast("decimal(20)"))
    ).first()
    return f"{n_rows}:{total}"


def blanks_to_nulls(frame: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings with nulls in the given columns."""
    return frame.withColumns({name: blank_to_null(name) for name in columns})


def read_rows(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    """Read chart rows (``chart_id``, ``id``, ``value``, extra columns) with blanks as nulls."""
    rows = blanks_to_nulls(read_table(spark, folder, "chart_rows"), "value", "url")
    return rows.select("chart_id", "id", "value", *extra_columns)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the change records for the chart rows, with blanks as nulls."""
    return blanks_to_nulls(read_table(spark, folder, "row_changes"), "value", "url")
