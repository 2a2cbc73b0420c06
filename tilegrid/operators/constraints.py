"""Database-style constraint checks and surrogate key generation for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from tilegrid.operators.joins import (
    count_rows_per_key,
    lookup,
    estimate_rows_per_key,
    union_all,
)
from tilegrid.operators.ordering import Order, with_position


def width_violations(
    df: DataFrame, keys: Sequence[str], byte_limits: Mapping[str, int]
) -> DataFrame:
    """Return one row for each value whose UTF-8 length exceeds its column's byte limit.

    The output columns are ``keys``, ``column_name``, ``n_bytes`` and ``max_bytes``.
    """
    stack_args = ", ".join(
        f"'{name}', octet_length(`{name}`), {n}" for name, n in byte_limits.items()
    )
    stack_expr = (
        f"stack({len(byte_limits)}, {stack_args}) AS (column_name, n_bytes, max_bytes)"
    )
    return df.selectExpr(*keys, stack_expr).filter("n_bytes > max_bytes")


def find_key_violations(
    df: DataFrame, key: str, by: Sequence[str] = (), primary: bool = False
) -> DataFrame:
    """Return duplicate ``key`` values per ``by`` group, with ``n_rows`` and reason ``repeated``.

    Nulls never count as duplicates. If ``primary`` is set, they are reported as ``missing``.
    """
    is_null_key = isnull(key)
    counts = count_rows_per_key(df if primary else df.filter(~is_null_key), [*by, key])
    reason = when(is_null_key, "missing").when(col("n_rows") > 1, "repeated")
    return counts.withColumn("reason", reason).filter("reason IS NOT NULL")


def find_orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign ``key`` has no matching parent row."""
    child_df = child_df.filter(isnotnull(key))
    parent_keys = parent_df.select(key).distinct()
    return lookup(
        child_df,
        parent_keys,
        [key],
        "anti",
        sizes=estimate_rows_per_key(child_df, [key]),
    )


def next_key(*key_dfs: DataFrame) -> int:
    """Return the maximum key plus one across single-column DataFrames, or 1 if there are no keys."""
    (max_key,) = (
        union_all(*[df.toDF("key") for df in key_dfs]).agg(F.max("key")).first()
    )
    return 1 if max_key is None else max_key + 1


def fill_missing_keys(df: DataFrame, key: str, order: Order, start: int) -> DataFrame:
    """Fill null ``key`` values with a sequence from ``start`` and flag them as ``is_generated``.

    Existing keys are preserved and do not advance the sequence. ``order`` must have no ties.
    """
    flagged = df.withColumn("is_generated", isnull(key))
    numbered = with_position(flagged.filter("is_generated"), order, name="_position")
    generated = numbered.withColumn(key, col("_position") + (start - 1)).drop(
        "_position"
    )
    return union_all(flagged.filter("NOT is_generated"), generated)
