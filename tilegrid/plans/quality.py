"""Queries that validate incoming rows against the constraints of their target tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilegrid.operators import audits, constraints
from tilegrid.operators.items import CHART_KEY
from tilegrid.operators.joins import union_all
from tilegrid.options import MAX_COLOR_BYTES, MAX_NAME_BYTES, MAX_TEXT_BYTES
from tilegrid.sources.tables import blanks_to_nulls, read_rows, read_table

# For each table: its key columns and the byte limits of its text columns.
WIDTH_RULES = {
    "chart_rows": (
        ["chart_id", "id"],
        {"value": MAX_TEXT_BYTES, "url": MAX_TEXT_BYTES},
    ),
    "set_inserts": (
        ["insert_id"],
        {"color_set_name": MAX_NAME_BYTES, "others_color": MAX_COLOR_BYTES},
    ),
    "color_inserts": (["insert_id"], {"hex_value": MAX_COLOR_BYTES}),
}


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find strings in chart rows and pending inserts that exceed their column's byte limit."""
    reports = [
        constraints.width_violations(read_table(spark, folder, table), keys, limits)
        .withColumnRenamed(keys[0], "row_key")
        .withColumn("table_name", lit(table))
        for table, (keys, limits) in WIDTH_RULES.items()
    ]
    return union_all(*reports).select(
        "table_name", "column_name", "row_key", "id", "n_bytes", "max_bytes"
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null item ids, and catalog keys that pending inserts would duplicate."""
    read = partial(read_table, spark, folder)
    sets = blanks_to_nulls(
        union_all(read("color_sets"), read("set_inserts")), "color_set_name"
    )
    colors = union_all(read("colors"), read("color_inserts"))

    def check_key(rule: str, df: DataFrame, key: str, **kwargs) -> DataFrame:
        violations = constraints.find_key_violations(df, key, **kwargs)
        return violations.withColumns(
            {"rule_name": lit(rule), "key_text": col(key).cast("string")}
        )

    return union_all(
        check_key("item_id", read("chart_rows"), "id", by=CHART_KEY, primary=True),
        check_key("set_key", sets, "color_set_id"),
        check_key("set_name", sets, "color_set_name"),
        check_key("color_key", colors, "color_id"),
    ).select("rule_name", "chart_id", "key_text", "reason", "n_rows")


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find colors that reference a missing set and chart rows that reference a missing chart."""
    read = partial(read_table, spark, folder)

    def check_foreign_key(
        table: str, id_col: str, foreign_key: str, parents: DataFrame
    ) -> DataFrame:
        return constraints.find_orphan_rows(
            read(table), parents, foreign_key
        ).selectExpr(
            f"'{table}' AS table_name",
            f"{id_col} AS child_id",
            f"{foreign_key} AS parent_id",
        )

    stored_and_pending_sets = union_all(read("color_sets"), read("set_inserts"))
    return union_all(
        check_foreign_key("colors", "color_id", "color_set_id", read("color_sets")),
        check_foreign_key(
            "color_inserts", "insert_id", "color_set_id", stored_and_pending_sets
        ),
        check_foreign_key("chart_rows", "id", "chart_id", read("charts")),
    )


def fill_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending color inserts, generating a catalog key wherever one is missing."""
    read = partial(read_table, spark, folder)
    inserts = read("color_inserts")
    start_key = constraints.next_key(
        read("color_sets").select("color_set_id"),
        read("colors").select("color_id"),
        inserts.select("color_id"),
    )
    return constraints.fill_missing_keys(inserts, "color_id", ["insert_id"], start_key)


def unsafe_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that would break or inject markup in unescaped output, by chart and issue."""
    return audits.audit_unsafe_text(
        read_rows(spark, folder, "url"), read_table(spark, folder, "charts")
    )
