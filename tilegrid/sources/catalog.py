"""The palette catalog: the ``color_sets`` and ``colors`` tables of a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.types import StructType

from tilegrid.functions.text import list_tokens
from tilegrid.options import DEFAULT_COLORS, DEFAULT_OTHERS_COLOR, DEFAULT_SET_NAME
from tilegrid.sources.store import Store
from tilegrid.sources.tables import SCHEMAS, read_table


class Catalog(Store):
    """A palette store that commits new color sets and their colors atomically."""

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> Catalog:
        """Open a catalog, seeding it with the built-in color set if it does not exist yet.

        Sets and colors share one key sequence, so the built-in set has key 1 and its colors 2-20.
        """
        catalog = cls(spark, root)
        if not catalog.version:
            seed = spark.range(1, 2, 1, 1).select(
                col("id").alias("color_set_id"),
                lit(DEFAULT_SET_NAME).alias("color_set_name"),
                lit(DEFAULT_OTHERS_COLOR).alias("others_color"),
            )
            tokens = posexplode(list_tokens(lit(DEFAULT_COLORS))).alias(
                "index", "hex_value"
            )
            colors = seed.select("color_set_id", tokens)
            catalog.add(
                seed, colors.withColumn("color_id", expr("color_set_id + index + 1"))
            )
            catalog.commit()
        return catalog

    @classmethod
    def copied(
        cls, spark: SparkSession, folder: str, root: str | None = None
    ) -> Catalog:
        """Open a catalog, seeding it from the tables in ``folder`` if it does not exist yet."""
        catalog = cls(spark, root)
        if not catalog.version:
            catalog.add(
                *[read_table(spark, folder, name) for name in ("color_sets", "colors")]
            )
            catalog.commit()
        return catalog

    @property
    def color_sets(self) -> DataFrame:
        return self.read("color_sets")

    @property
    def colors(self) -> DataFrame:
        return self.read("colors")

    def add(self, color_sets: DataFrame, colors: DataFrame) -> None:
        """Append already validated rows. They become visible at the next commit."""
        for name, df in (("color_sets", color_sets), ("colors", colors)):
            self.meanwhile(
                self.append, name, df.select(StructType.fromDDL(SCHEMAS[name]).names)
            )
