"""Compact the palette catalog without changing the appearance of any chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    isnull,
    sha2,
    struct,
    substring,
    when,
)

from tilegrid.functions.text import ascii_lower, blank_to_null
from tilegrid.jobs.stored_charts import StoredCharts
from tilegrid.operators.joins import count_rows_per_key, salted_lookup
from tilegrid.operators.palettes import COLOR_SET_KEY, catalog_slots
from tilegrid.options import DEFAULT_SET_NAME
from tilegrid.sources.catalog import Catalog
from tilegrid.sources.scratch import materialize, scratch_scope

_NAME_COLUMN = "color_set_name"
_USES_SET_PREDICATE = "NOT palette_source <=> '1' AND color_set_name <> ''"


def catalog_compact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Drop unused color sets, merge duplicates, and update the charts that reference them.

    ``output`` is a catalog path. A new catalog is initialized from the tables in ``folder``. Its
    ``color_sets``, ``colors`` and ``charts`` are replaced in one commit. The built-in set is always
    retained.

    Returns:
        One row per set with its ``action`` (``kept``, ``merged`` or ``dropped``), the ``kept_id``
        of the set its charts now reference, and its chart counts before and after compaction
        (``n_before``, ``n_after``).
    """
    catalog = Catalog(spark, output)
    stored = StoredCharts.read(spark, folder, catalog.root if catalog.version else None)
    with scratch_scope():
        plan = catalog.replace("compaction", _build_compaction_plan(stored))
    removed_sets = plan.filter("action <> 'kept'")
    for name, table in (("color_sets", stored.color_sets), ("colors", stored.colors)):
        catalog.meanwhile(
            catalog.replace,
            name,
            salted_lookup(table, removed_sets, COLOR_SET_KEY, "anti"),
        )
    renames = plan.filter("action = 'merged'").select(_NAME_COLUMN, "kept_name")
    name = coalesce(when(expr(_USES_SET_PREDICATE), col("kept_name")), _NAME_COLUMN)
    charts = salted_lookup(stored.charts, renames, [_NAME_COLUMN]).withColumn(
        _NAME_COLUMN, name
    )
    catalog.replace("charts", charts.drop("kept_name"))
    catalog.commit()
    return plan.drop(_NAME_COLUMN, "kept_name")


def _build_compaction_plan(stored: StoredCharts) -> DataFrame:
    usage_counts = count_rows_per_key(
        stored.charts.filter(_USES_SET_PREDICATE), [_NAME_COLUMN]
    )
    color_sets = materialize(
        _with_palette_fingerprint(stored.color_sets, stored.colors)
        .join(usage_counts, _NAME_COLUMN, "left")
        .withColumn("is_custom", ~col(_NAME_COLUMN).eqNullSafe(DEFAULT_SET_NAME))
        .withColumn("look", expr("IF(n_rows > 0 OR NOT is_custom, look, NULL)"))
        .fillna({"n_rows": 0})
    )
    canonical_sets = (
        color_sets.filter("look IS NOT NULL")
        .groupBy("look")
        .agg(
            F.min(struct("is_custom", *COLOR_SET_KEY, _NAME_COLUMN)).alias("kept"),
            F.sum("n_rows").alias("n_charts"),
        )
    )
    is_canonical = expr("kept.color_set_id = color_set_id")
    action = (
        when(isnull("kept"), "dropped").when(is_canonical, "kept").otherwise("merged")
    )
    return salted_lookup(color_sets, canonical_sets, ["look"]).select(
        *COLOR_SET_KEY,
        _NAME_COLUMN,
        action.alias("action"),
        col("kept.color_set_id").alias("kept_id"),
        col(f"kept.{_NAME_COLUMN}").alias("kept_name"),
        col("n_rows").alias("n_before"),
        when(is_canonical, col("n_charts")).otherwise(0).alias("n_after"),
    )


def _with_palette_fingerprint(color_sets: DataFrame, colors: DataFrame) -> DataFrame:
    """Add a ``look`` fingerprint shared by sets whose colors match per slot, ignoring ASCII case.

    Per-slot hashes are XORed into a 120-bit digest, so sets can be any size.
    """
    slot_hash = sha2(concat_ws(":", "slot", ascii_lower("color")), 256)
    hash_parts = [
        conv(substring(slot_hash, start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    digest = array(count("*"), *map(bit_xor, hash_parts)).alias("digest")
    digests = catalog_slots(colors).groupBy(*COLOR_SET_KEY).agg(digest)
    fingerprint = struct(
        ascii_lower(blank_to_null("others_color")).alias("others_color"), "digest"
    )
    return color_sets.join(digests, "color_set_id", "left").withColumn(
        "look", fingerprint
    )
