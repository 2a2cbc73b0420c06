"""Many-to-one lookup joins that handle null and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, least, lit

from tilegrid.functions.geometry import div
from tilegrid.sources.scratch import max_source_bytes

# A key is hot if it has enough rows for two salt buckets. Only the hottest keys are salted;
# adaptive query execution (AQE) handles the rest.
ROWS_PER_SALT = 250_000
SAMPLES_PER_SALT = 20
MAX_SALTS = 100_000
MAX_SALTED_KEYS = 1_000

# Skew is harmless if either side is below this size, because Spark broadcasts it by default.
MIN_SALTED_BYTES = 10 * 2**20

# Spark estimates table size from file size, but millions of similar rows can compress to a few MB.
MAX_BROADCAST_ROWS = 250_000

# Maximum Bloom filter size in 64-bit words. A saturated filter only yields more false positives.
MAX_FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys`` using null-safe equality.

    The lookup table usually grows with the data, so it gets no broadcast hint. Spark broadcasts it
    if it is small enough. Otherwise both sides are shuffled and AQE splits skewed partitions. AQE
    can only do that if each side comes directly from a shuffle. The null-safe keys guarantee this,
    because they never match the partitioning of an upstream aggregation.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        sizes: The row count (``n_rows``) per key in ``rows``, either exact or from
            :func:`estimate_rows_per_key`. If given, the hottest keys are salted before the join.
            Salting replicates only the lookup rows for those keys, whereas each AQE split would
            reread all lookup rows in its partition.
        shuffle: Whether to prevent broadcasting either side, regardless of estimated size.
    """
    keys = list(keys)
    if sizes is not None and (shuffle or _may_skew(rows, lookup_df)):
        hot_keys = _find_hot_keys(sizes, keys)
        if hot_keys.num_rows:
            salted_dfs = _salt(rows, lookup_df, keys, hot_keys)
            return lookup(*salted_dfs, [*keys, "_salt"], how, shuffle=shuffle).drop(
                "_salt"
            )
    if shuffle:
        lookup_df = lookup_df.hint("merge")
    aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return rows.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup`, salting any hot keys detected by sampling.

    Args:
        like: A DataFrame that is cheaper to sample than ``rows`` and contains every key at least
            as often.
    """
    if not _may_skew(rows, lookup_df):
        return lookup(rows, lookup_df, keys, how)
    return lookup(
        rows,
        lookup_df,
        keys,
        how,
        estimate_rows_per_key(rows if like is None else like, keys),
    )


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` with a low match rate, avoiding a shuffle of rows that cannot match.

    Both sides are scanned more than once, so they should be materialized.
    """
    if is_small(rows) or rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return salted_lookup(rows, lookup_df, keys, how)
    if is_small(lookup_df) and not is_large(lookup_df):
        return lookup(rows, broadcast(lookup_df), keys, how)
    candidates_df, unmatched_df = split_by_keys(rows, lookup_df, keys)
    sizes = estimate_rows_per_key(rows, keys) if sizes is None else sizes
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*keys).distinct()
    joined_df = lookup(candidates_df, lookup_df, keys, how, sizes, shuffle=True)
    return joined_df if how in ("inner", "semi") else union_all(joined_df, unmatched_df)


def split_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against a materialized table.

    Uses a bounded-size Bloom filter, so ``rows`` is not shuffled and equal keys end up in the same
    output. The join keys must have the same types on both sides.
    """
    n_words = min(2 ** (lookup_df.count() // 2).bit_length(), MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"{key_hash} & {n_words - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46)
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return joined_df.filter(may_match).drop(*bloom_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's sources are small enough for any query plan to be cheap."""
    return max_source_bytes(df) < MIN_SALTED_BYTES


def is_large(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table has too many rows to broadcast."""
    return materialized_df.count() > MAX_BROADCAST_ROWS


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``n_rows``."""
    return rows.groupBy(*keys).agg(expr("count(*) AS n_rows"))


def estimate_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate :func:`count_rows_per_key` from a sample. Only suitable for detecting hot keys."""
    rows_per_sample = ROWS_PER_SALT // SAMPLES_PER_SALT
    counts_df = count_rows_per_key(
        rows.select(*keys).sample(1 / rows_per_sample, seed=0), keys
    )
    return counts_df.withColumn("n_rows", expr(f"n_rows * {rows_per_sample}"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _may_skew(rows: DataFrame, lookup_df: DataFrame) -> bool:
    return not (is_small(rows) or is_small(lookup_df))


def _find_hot_keys(sizes: DataFrame, keys: list[str]) -> pa.Table:
    """Return up to ``MAX_SALTED_KEYS`` hot keys, each with its number of salt buckets."""
    return (
        sizes.filter(col("n_rows") >= 2 * ROWS_PER_SALT)
        .orderBy(desc("n_rows"))
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys, least(div("n_rows", ROWS_PER_SALT), lit(MAX_SALTS)).alias("_salt")
        )
        .toArrow()
    )


def _salt(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], hot_keys: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across salt buckets and replicate its lookup row to each."""
    salt_counts_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))
    # Salting by partition ID also spreads duplicate rows, and is stable across task retries.
    row_salt = expr("spark_partition_id() % coalesce(_salt, 1)")
    exploded_salts = expr("explode(sequence(0, coalesce(_salt, 1) - 1))")
    return (
        lookup(rows, salt_counts_df, keys).withColumn("_salt", row_salt),
        lookup(lookup_df, salt_counts_df, keys).withColumn("_salt", exploded_salts),
    )
