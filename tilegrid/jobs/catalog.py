"""Jobs that load palettes into the catalog and enforce its constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tilegrid.functions.text import exceeds_byte_length
from tilegrid.jobs.steps import QUARANTINE
from tilegrid.operators.claims import resolve_claims_in_order
from tilegrid.operators.constraints import fill_missing_keys, next_key
from tilegrid.operators.joins import lookup, salted_lookup, union_all
from tilegrid.operators.ordering import with_position
from tilegrid.operators.palettes import COLOR_SET_KEY
from tilegrid.options import DEFAULT_OTHERS_COLOR, MAX_COLOR_BYTES, MAX_NAME_BYTES
from tilegrid.sources.catalog import Catalog
from tilegrid.sources.scratch import materialize
from tilegrid.sources.tables import blanks_to_nulls, read_table

NAME_KEY = ("color_set_name",)


def catalog_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded palettes into a copy of the catalog, and return the whole catalog.

    The result has one row per color set and color. ``is_new`` marks the newly loaded sets.
    """
    catalog = Catalog.copied(spark, folder, output)
    first_key = load_palettes(catalog, read_table(spark, folder, "palette_uploads"))
    colors = catalog.colors.filter("color_set_id IS NOT NULL")
    non_empty_set_ids = colors.select(*COLOR_SET_KEY).distinct()
    # Avoid an outer join, which could not split a heavily skewed color set across tasks.
    sets_with_colors = union_all(
        salted_lookup(colors, catalog.color_sets, COLOR_SET_KEY, "inner"),
        lookup(catalog.color_sets, non_empty_set_ids, COLOR_SET_KEY, "anti"),
    )
    return sets_with_colors.select(
        *catalog.color_sets.columns,
        "color_id",
        "hex_value",
        (col("color_set_id") >= first_key).alias("is_new"),
    )


def load_palettes(catalog: Catalog, uploads: DataFrame) -> int:
    """Load uploaded palettes into the catalog and return the first assigned key.

    A palette that fails any check is rejected entirely, and its rows are written to ``quarantine``
    with the reason. Existing names are rejected, so reloading an upload adds nothing. Keys are
    assigned in name order, to each set and then to its colors.
    """
    upload_rows = blanks_to_nulls(
        uploads, "color_set_name", "hex_value", "others_color"
    )
    palettes = materialize(_validate_palettes(upload_rows, catalog.color_sets))
    accepted = palettes.filter("reason IS NULL").select(*NAME_KEY, "others_color")
    colors = upload_rows.filter("color_position IS NOT NULL").select(
        *NAME_KEY, "color_position", "hex_value"
    )
    colors = salted_lookup(
        colors.distinct(), accepted, NAME_KEY, "semi", like=upload_rows
    )
    entries = materialize(union_all(accepted, colors))

    first_key = next_key(*_get_existing_keys(catalog))
    is_color = isnotnull("color_position")
    numbered = with_position(entries, [*NAME_KEY, is_color, "color_position"])
    numbered = materialize(
        numbered.withColumn("key", col("position") + (first_key - 1))
    )
    new_sets = numbered.filter(~is_color).selectExpr(
        *NAME_KEY, "others_color", "key AS color_set_id"
    )
    new_colors = numbered.filter(is_color).selectExpr(
        *NAME_KEY, "hex_value", "key AS color_id"
    )

    catalog.add(
        _with_default_others_color(new_sets),
        salted_lookup(new_colors, new_sets, NAME_KEY),
    )
    rejected = palettes.filter("reason IS NOT NULL").select(*NAME_KEY, "reason")
    catalog.replace(QUARANTINE, salted_lookup(upload_rows, rejected, NAME_KEY, "inner"))
    catalog.commit()
    return first_key


def catalog_replay_inserts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the pending inserts to a copy of the catalog, and return the outcome of each."""
    return replay_inserts(
        Catalog.copied(spark, folder, output),
        read_table(spark, folder, "set_inserts"),
        read_table(spark, folder, "color_inserts"),
    )


def replay_inserts(
    catalog: Catalog, set_inserts: DataFrame, color_inserts: DataFrame
) -> DataFrame:
    """Apply single-row inserts as if they ran sequentially, sets before colors.

    An insert without a key consumes the next value of the sequence shared by both tables, even if
    it then fails. Failed inserts are written to ``quarantine``.

    Returns:
        ``target_table``, ``insert_id``, ``assigned_key`` and ``status`` of every insert.
    """
    inserts = union_all(
        set_inserts.withColumnRenamed("color_set_id", "key").withColumn(
            "is_color", lit(False)
        ),
        color_inserts.withColumnRenamed("color_id", "key").withColumn(
            "is_color", lit(True)
        ),
    )
    inserts = blanks_to_nulls(inserts, "color_set_name", "others_color", "hex_value")
    first_key = next_key(inserts.select("key"), *_get_existing_keys(catalog))
    keyed = fill_missing_keys(inserts, "key", ["is_color", "insert_id"], first_key)
    keyed = materialize(
        keyed.withColumn("too_long", _is_name_too_long() | _is_color_too_long())
    )

    sets = materialize(_validate_set_inserts(keyed.filter("NOT is_color"), catalog))
    new_sets = sets.filter("status = 'accepted'").withColumn("color_set_id", col("key"))
    parent_sets = union_all(catalog.color_sets, new_sets)
    colors = materialize(
        _validate_color_inserts(keyed.filter("is_color"), catalog, parent_sets)
    )
    new_colors = colors.filter("status = 'accepted'").withColumnRenamed(
        "key", "color_id"
    )

    outcomes = union_all(sets, colors).selectExpr(
        "IF(is_color, 'colors', 'color_sets') AS target_table",
        "insert_id",
        "key AS assigned_key",
        "status",
        "struct(color_set_name, others_color, hex_value, color_set_id) AS content",
    )
    catalog.add(_with_default_others_color(new_sets), new_colors)
    catalog.replace(QUARANTINE, outcomes.filter("status <> 'accepted'"))
    catalog.commit()
    return outcomes.drop("content")


def _validate_palettes(upload_rows: DataFrame, color_sets: DataFrame) -> DataFrame:
    """Return each uploaded palette's name, ``others_color`` and rejection ``reason``, if any."""
    positions = upload_rows.groupBy(*NAME_KEY, "color_position").agg(
        F.max(_is_color_too_long()).alias("too_long"),
        expr("min(struct(hex_value)) <> max(struct(hex_value)) AS differ"),
        expr("min(others_color) AS lowest"),
        expr("max(others_color) AS highest"),
    )
    palettes = positions.groupBy(*NAME_KEY).agg(
        expr("any(too_long) AS too_long"),
        expr("any(differ AND color_position IS NOT NULL) AS two_colors"),
        expr("min(lowest) <> max(highest) AS two_others"),
        expr("min(lowest) AS others_color"),
    )
    reason = (
        when(isnull("color_set_name"), "missing_name")
        .when(_is_name_too_long(), "name_too_long")
        .when(col("name_stored"), "name_stored")
        .when(col("too_long"), "color_too_long")
        .when(col("two_colors"), "two_colors_in_one_position")
        .when(col("two_others"), "two_others_colors")
    )
    palettes = _with_key_exists_flag(
        palettes, color_sets, "color_set_name", "name_stored"
    )
    return palettes.select(*NAME_KEY, "others_color", reason.alias("reason"))


def _validate_set_inserts(inserts: DataFrame, catalog: Catalog) -> DataFrame:
    existing_sets = catalog.color_sets.withColumnRenamed("color_set_id", "key")
    flagged = _with_key_exists_flag(inserts, existing_sets, "key", "key_stored")
    flagged = _with_key_exists_flag(
        flagged, existing_sets, "color_set_name", "name_stored"
    )
    candidates = flagged.filter("NOT (too_long OR key_stored OR name_stored)")
    accepted = resolve_claims_in_order(
        candidates, "insert_id", ["key", "color_set_name"]
    )
    for key_column, id_alias in (
        ("key", "key_won_by"),
        ("color_set_name", "name_won_by"),
    ):
        accepted_keys = accepted.selectExpr(
            key_column, f"insert_id AS {id_alias}"
        ).dropna()
        flagged = salted_lookup(flagged, accepted_keys, [key_column], like=inserts)
    status = (
        when(col("too_long"), "too_long")
        .when(expr("key_stored OR key_won_by < insert_id"), "duplicate_key")
        .when(expr("name_stored OR name_won_by < insert_id"), "duplicate_name")
        .otherwise("accepted")
    )
    return flagged.select(*inserts.columns, status.alias("status"))


def _validate_color_inserts(
    inserts: DataFrame, catalog: Catalog, parent_sets: DataFrame
) -> DataFrame:
    """Add a ``status`` to each color insert.

    Colors have only one unique column, so the first valid insert for each key is accepted.
    """
    flagged = _with_key_exists_flag(
        inserts, catalog.colors.selectExpr("color_id AS key"), "key", "key_stored"
    )
    flagged = _with_key_exists_flag(flagged, parent_sets, "color_set_id", "has_parent")
    flagged = flagged.withColumn(
        "orphan", expr("color_set_id IS NOT NULL AND NOT has_parent")
    )
    candidates = flagged.filter("NOT (too_long OR key_stored OR orphan)")
    accepted_keys = candidates.groupBy("key").agg(expr("min(insert_id) AS key_won_by"))
    status = (
        when(col("too_long"), "too_long")
        .when(expr("key_stored OR key_won_by < insert_id"), "duplicate_key")
        .when(col("orphan"), "no_parent")
        .otherwise("accepted")
    )
    flagged = salted_lookup(flagged, accepted_keys, ["key"], like=inserts)
    return flagged.select(*inserts.columns, status.alias("status"))


def _with_key_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_name: str
) -> DataFrame:
    """Flag rows whose ``key`` is non-null and exists in ``lookup_df``, where it must be unique."""
    existing_keys = lookup_df.select(key, lit(True).alias(flag_name)).dropna()
    return salted_lookup(df, existing_keys, [key]).withColumn(
        flag_name, isnotnull(flag_name)
    )


def _get_existing_keys(catalog: Catalog) -> list[DataFrame]:
    return [
        catalog.color_sets.select("color_set_id"),
        catalog.colors.select("color_id"),
    ]


def _is_name_too_long() -> Column:
    return exceeds_byte_length("color_set_name", MAX_NAME_BYTES)


def _is_color_too_long() -> Column:
    return exceeds_byte_length("hex_value", MAX_COLOR_BYTES) | exceeds_byte_length(
        "others_color", MAX_COLOR_BYTES
    )


def _with_default_others_color(color_sets: DataFrame) -> DataFrame:
    return color_sets.fillna({"others_color": DEFAULT_OTHERS_COLOR})
