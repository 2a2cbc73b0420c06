"""Resolve conflicts between ordered inserts (claims) under multiple unique constraints."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, least, when

from tilegrid.operators.joins import salted_lookup, union_all
from tilegrid.operators.ordering import with_position
from tilegrid.operators.waves import resolve_in_waves
from tilegrid.sources.scratch import materialize

# Each block is replayed in memory on a single Python worker.
CLAIMS_PER_BLOCK = 250_000


def resolve_claims_in_order(
    claims: DataFrame, order: str, unique: Sequence[str]
) -> DataFrame:
    """Return the claims accepted when applied sequentially by their distinct ``order`` values.

    A claim is accepted unless an earlier accepted claim has the same value in any ``unique``
    column; nulls never conflict. A rejected claim does not block later ones, so outcomes can form
    dependency chains of any length.

    Claims without conflicts are accepted immediately. The rest are numbered once and split into
    bounded blocks that are replayed in waves. Claims that depend on another block in the same wave
    are deferred.

    Returns:
        The ``order`` and ``unique`` columns of the accepted claims.
    """
    columns = [order, *unique]
    marked = materialize(
        _mark_conflicts(materialize(claims.select(*columns)), order, unique)
    )

    def resolve_wave(
        wave: DataFrame, accepted_dfs: list[DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        if accepted_dfs:
            for name in unique:
                accepted_keys = union_all(*accepted_dfs).select(name).dropna()
                wave = salted_lookup(wave, accepted_keys, [name], "anti")
            wave = materialize(wave)
        wave = _mark_conflicts(wave, order, unique)
        replayed = materialize(
            wave.groupBy("block").applyInArrow(
                lambda block: _replay_block(block, order, unique), wave.schema
            )
        )
        return replayed.filter("won").select(*columns), replayed.filter("won IS NULL")

    first_conflict = least(order, *[f"first_{name}" for name in unique]).alias("reach")
    conflicts = marked.filter("won IS NULL").select(*columns, first_conflict)
    conflicts = with_position(conflicts, [order], name="turn")
    replayed = resolve_in_waves(
        conflicts, CLAIMS_PER_BLOCK, resolve_wave, col(order), col("reach")
    )
    return union_all(marked.filter("won").select(*columns), replayed)


def _mark_conflicts(claims: DataFrame, order: str, unique: Sequence[str]) -> DataFrame:
    """Add the earliest ``order`` of each duplicate key and set ``won`` on conflict-free claims."""
    marked = claims
    for name in unique:
        conflicts = (
            claims.filter(isnotnull(name))
            .groupBy(name)
            .agg(when(count("*") > 1, F.min(order)).alias(f"first_{name}"))
        )
        marked = salted_lookup(marked, conflicts.dropna(), [name], like=claims)
    is_conflict_free = isnull(coalesce(*[f"first_{name}" for name in unique]))
    return marked.withColumn("won", when(is_conflict_free, True))


def _replay_block(block: pa.Table, order: str, unique: Sequence[str]) -> pa.Table:
    """Compute ``won``, leaving it null where the outcome depends on a claim before this block."""
    block = block.sort_by(order)
    block_start = block[order][0].as_py()
    accepted_keys = set()
    pending_keys = set()
    outcomes = []
    for claim in block.to_pylist():
        conflict_columns = [
            name for name in unique if claim[f"first_{name}"] is not None
        ]
        keys = {(name, claim[name]) for name in conflict_columns}
        if keys & accepted_keys:
            outcomes.append(False)
        elif keys & pending_keys or any(
            claim[f"first_{name}"] < block_start for name in conflict_columns
        ):
            outcomes.append(None)
            pending_keys |= keys
        else:
            outcomes.append(True)
            accepted_keys |= keys
    return block.drop_columns("won").append_column(
        "won", pa.array(outcomes, pa.bool_())
    )
