"""Palettes as rows of ``slot`` and ``color``, from inline lists or from the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from tilegrid.functions.text import ascii_lower, blank_to_null, list_tokens
from tilegrid.operators.joins import count_rows_per_key, lookup, union_all
from tilegrid.operators.ordering import with_position
from tilegrid.options import DEFAULT_OTHERS_COLOR, ChartOptions
from tilegrid.sources.catalog import Catalog

COLOR_SET_KEY = ("color_set_id",)


@dataclass(frozen=True)
class Palette:
    """A palette's ``slots``, its slot count, and the fallback color for values without a slot."""

    slots: DataFrame
    n_slots: int
    others_color: str

    @classmethod
    def named_by(
        cls, spark: SparkSession, options: ChartOptions, catalog: str | None = None
    ) -> Palette:
        """Resolve the palette in ``options``, either an inline list or a named catalog color set.

        Args:
            catalog: The catalog directory. A catalog with the built-in set is created if needed.

        Raises:
            ValueError: If the catalog has no color set with that name.
        """
        if options.palette_name is None:
            return cls._inline(spark, options)
        return cls._stored(Catalog.fresh(spark, catalog), options.palette_name)

    @classmethod
    def _inline(cls, spark: SparkSession, options: ChartOptions) -> Palette:
        colors_df = spark.range(0, 1, 1, 1).select(
            lit(",".join(options.palette)).alias("colors")
        )
        return cls(
            explode_color_lists(colors_df, "colors"),
            len(options.palette),
            options.others_color,
        )

    @classmethod
    def _stored(cls, catalog: Catalog, name: str) -> Palette:
        color_set = catalog.color_sets.filter(col("color_set_name") == name).first()
        if color_set is None:
            raise ValueError(f"no color set is named {name!r}")
        colors_df = catalog.colors.filter(col("color_set_id") == color_set.color_set_id)
        slots_df = catalog_slots(colors_df).select("slot", "color")
        return cls(
            slots_df, colors_df.count(), color_set.others_color or DEFAULT_OTHERS_COLOR
        )


def explode_color_lists(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of comma-separated colors into one row per ``slot`` and ``color``.

    Empty tokens do not use a slot. All other tokens are preserved verbatim.
    """
    other_columns = [name for name in df.columns if name != column]
    tokens_df = df.select(
        *other_columns, posexplode(list_tokens(column)).alias("slot", "color")
    )
    return tokens_df.withColumn("slot", col("slot") + 1)


def catalog_slots(colors_df: DataFrame) -> DataFrame:
    """Assign slots within each color set in ``color_id`` order. A blank color keeps its slot."""
    set_colors_df = colors_df.filter("color_set_id IS NOT NULL").select(
        "color_set_id", "color_id", blank_to_null("hex_value").alias("color")
    )
    numbered_df = with_position(set_colors_df, ["color_id"], COLOR_SET_KEY, "slot")
    return numbered_df.selectExpr(
        "color_set_id", "int(slot) AS slot", "color_id", "color"
    )


def max_palette_size(styles_df: DataFrame, length: str = "n_slots") -> int:
    """Return the largest palette size among the given charts, or 0 if there are none."""
    return styles_df.agg(F.max(length)).first()[0] or 0


def find_changed_slots(old_colors_df: DataFrame, new_colors_df: DataFrame) -> DataFrame:
    """Return the color set slots whose ``old_color`` and ``new_color`` differ."""
    old_slots_df = catalog_slots(old_colors_df).withColumnRenamed("color", "old_color")
    return (
        union_all(old_slots_df, catalog_slots(new_colors_df))
        .groupBy(*COLOR_SET_KEY, "slot")
        .agg(expr("max(old_color) AS old_color"), expr("max(color) AS new_color"))
        .filter("NOT old_color <=> new_color")
    )


def match_stored_sets(
    palettes_df: DataFrame, color_sets_df: DataFrame, colors_df: DataFrame
) -> DataFrame:
    """Add ``stored_set_id``, the lowest id of a color set with the same colors in the same order.

    ``palettes_df`` has a lowercase, comma-separated ``palette`` and its ``n_colors``. A set's
    colors are concatenated only if some palette has the same length, so no aggregated list has
    more colors than the longest palette.
    """
    counts_df = count_rows_per_key(colors_df, COLOR_SET_KEY)
    lengths_df = lookup(
        counts_df.toDF(*COLOR_SET_KEY, "n_colors"), color_sets_df, COLOR_SET_KEY, "semi"
    )
    candidates_df = lookup(
        lengths_df, palettes_df.select("n_colors").distinct(), ["n_colors"], "semi"
    )
    # A null color becomes an empty token, which never matches a palette.
    color_list = expr(
        "listagg(coalesce(hex_value, ''), ',') WITHIN GROUP (ORDER BY color_id)"
    )
    stored_palettes_df = (
        lookup(colors_df, candidates_df, COLOR_SET_KEY, "inner", sizes=counts_df)
        .groupBy("color_set_id", "n_colors")
        .agg(ascii_lower(color_list).alias("palette"))
        .groupBy("palette", "n_colors")
        .agg(expr("min(color_set_id) AS stored_set_id"))
    )
    return lookup(palettes_df, stored_palettes_df, ["palette", "n_colors"])
