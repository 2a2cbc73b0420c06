"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries are hashed into blocks and candidates into stripes. Each (block, stripe) pair, or cell, is
processed in one task, where int8 tile products estimate every distance within a known error bound.
Only pairs that the bound cannot prune are recomputed in double precision and pushed onto the
query's top-k heap, whose largest distance then prunes later tiles. The bound always holds, so no
true neighbour is missed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tilegrid.llm.arrays import (
    expand_run_lengths,
    run_offsets,
    iter_key_runs,
    unpack_rows,
)
from tilegrid.operators.ordering import top_per_group

# Each task keeps one query block in memory and streams a candidate stripe one tile at a time.
NUMBERS_PER_QUERY_BLOCK = 2**22
MAX_ROWS_PER_STRIPE = 2**18
ROWS_PER_TILE = 2**10

_MAX_INT8_CODE = 127
# Margin for floating-point error in the distance estimates, as a fraction of the vector norm.
_ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, or all if fewer exist.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id or a vector of a different dimension. Rows are dropped if the id is null, or if the
    vector is null, empty, all zeros or has a null or non-finite component. Duplicate candidates are
    ranked separately. Duplicate queries are deduplicated, and different vectors with the same query
    id share one ranking. If either input is empty, the result is empty.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``distance``. Ties are broken by
        ascending ``vec_id``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_candidates = candidates.count()
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    n_query_elements = queries.agg(F.sum("width")).first()[0] or 0
    n_blocks = n_query_elements // NUMBERS_PER_QUERY_BLOCK + 1
    n_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes_for_parallelism = min(n_tasks // n_blocks, n_candidates // ROWS_PER_TILE)
    n_stripes = max(
        1, stripes_for_parallelism, math.ceil(n_candidates / MAX_ROWS_PER_STRIPE)
    )

    def assign_cells(
        rows: DataFrame, block: Column, stripe: Column, is_query: bool
    ) -> DataFrame:
        rows = rows.select("*", block.alias("block"), stripe.alias("stripe"))
        cell = col("block").cast("bigint") * n_stripes + col("stripe")
        key_cols = [cell.alias("cell"), lit(int(is_query)).alias("is_query")]
        return rows.select(*key_cols, "width", "vec_id", "embedding")

    # Salt with the partition id, which spreads duplicate rows and is stable across task retries.
    candidate_stripe = _hash_bucket(n_stripes, spark_partition_id())
    neighbours = (
        assign_cells(
            queries, _hash_bucket(n_blocks), _explode_buckets(n_stripes), is_query=True
        )
        .unionByName(
            assign_cells(
                candidates, _explode_buckets(n_blocks), candidate_stripe, is_query=False
            )
        )
        .repartition(min(n_blocks * n_stripes, 16 * n_tasks), "cell")
        .sortWithinPartitions("cell", desc("is_query"), "width", "vec_id")
        .mapInArrow(
            partial(_search_cells, k=k),
            "query_id BIGINT, vec_id BIGINT, distance DOUBLE",
        )
    )
    ranked = top_per_group(neighbours, k, ["distance", "vec_id"], ["query_id"])
    return ranked.select("query_id", "rank", "vec_id", "distance")


class QuantizedTile:
    """A batch of vectors with their int8 ``codes`` and per-vector scale factors.

    Attributes:
        errors: Distance from each vector to its dequantised form. By the triangle inequality, the
            exact and dequantised distances of a pair differ by at most the sum of their errors.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors.astype(np.float64)
        max_abs = np.abs(self.vectors).max(axis=1)
        self.scales = np.maximum(max_abs / _MAX_INT8_CODE, np.finfo(np.float64).tiny)
        self.codes = np.rint(self.vectors / self.scales[:, None]).astype(np.int8)
        dequantized = self.codes * self.scales[:, None]
        self.squares = np.square(dequantized).sum(axis=1)
        self.errors = np.linalg.norm(self.vectors - dequantized, axis=1)
        self.errors += _ROUNDING_TOLERANCE * np.sqrt(self.squares)

    def distance_bounds(self, other: QuantizedTile) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between the two tiles."""
        # Float matmul is much faster than integer matmul, and exact while sums fit in the mantissa.
        fits_float32 = self.codes.shape[1] * _MAX_INT8_CODE**2 < 2**24
        dtype = np.float32 if fits_float32 else np.float64
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        sq_distances = dot_products * np.outer(-2 * self.scales, other.scales)
        sq_distances += np.add.outer(self.squares, other.squares)
        estimates = np.sqrt(sq_distances.clip(0))
        margins = np.add.outer(self.errors, other.errors)
        return estimates - margins, estimates + margins


class _TopKSearch:
    """Search state for a query tile: one heap per query of the ``k`` nearest candidates so far."""

    def __init__(self, queries: QuantizedTile, k: int) -> None:
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.worst = np.full(len(queries.ids), np.inf)

    def offer(self, tile: QuantizedTile) -> None:
        lower, upper = self.queries.distance_bounds(tile)
        is_self_match = self.queries.ids[:, None] == tile.ids
        upper[is_self_match] = np.inf
        cutoffs = self.worst
        if len(tile.ids) >= self.k:
            cutoffs = np.minimum(
                cutoffs, np.partition(upper, self.k - 1, axis=1)[:, self.k - 1]
            )
        rerank_mask = ~(is_self_match | (lower > cutoffs[:, None]))
        for query_idx in np.flatnonzero(rerank_mask.any(axis=1)).tolist():
            diffs = (
                tile.vectors[rerank_mask[query_idx]] - self.queries.vectors[query_idx]
            )
            distances = np.sqrt(np.square(diffs).sum(axis=1))
            self._push(
                query_idx, distances.tolist(), tile.ids[rerank_mask[query_idx]].tolist()
            )

    def results(self) -> pa.RecordBatch:
        entries = [entry for heap in self.heaps for entry in heap]
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    self.queries.ids, [len(heap) for heap in self.heaps]
                ),
                "vec_id": pa.array([-vec_id for _, vec_id in entries], pa.int64()),
                "distance": pa.array(
                    [-distance for distance, _ in entries], pa.float64()
                ),
            }
        )

    def _push(self, query_idx: int, distances: list[float], ids: list[int]) -> None:
        """Push candidates onto a query's heap, negated so that the farthest is at the root."""
        heap = self.heaps[query_idx]
        for distance, vec_id in zip(distances, ids, strict=True):
            push = heapq.heappush if len(heap) < self.k else heapq.heappushpop
            push(heap, (-distance, -vec_id))
        if len(heap) == self.k:
            self.worst[query_idx] = -heap[0][0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    )


def _hash_bucket(n_buckets: int, *salt: Column) -> Column:
    return pmod(xxhash64("vec_id", "embedding", *salt), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _search_cells(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Run a top-k search per cell. Rows must be sorted by cell, with queries before candidates."""
    for _, cell_runs in groupby(iter_key_runs(batches, "cell"), itemgetter(0)):
        searches: dict[int, list[_TopKSearch]] = {}
        for is_query, batch in iter_key_runs(map(itemgetter(1), cell_runs), "is_query"):
            for width, ids, vectors in _iter_tiles(batch):
                if is_query:
                    searches.setdefault(width, []).append(
                        _TopKSearch(QuantizedTile(ids, vectors), k)
                    )
                elif width in searches:
                    tile = QuantizedTile(*_drop_excess_duplicates(ids, vectors, k))
                    for search in searches[width]:
                        search.offer(tile)
        yield from (search.results() for group in searches.values() for search in group)


def _iter_tiles(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for width, batch in iter_key_runs([rows], "width"):
        for start in range(0, batch.num_rows, ROWS_PER_TILE):
            tile = batch[start : start + ROWS_PER_TILE]
            yield width, tile["vec_id"].to_numpy(), unpack_rows(
                tile["embedding"], width
            )


def _drop_excess_duplicates(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """Drop duplicate vectors that cannot rank in the top ``k``. Input must be sorted by id.

    Only the first ``k`` copies of a vector can be returned, not counting a query's self-matches.
    """
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(vector_bytes, kind="stable")
    _, duplicate_rank = expand_run_lengths(np.diff(run_offsets(vector_bytes[order])))
    keep_indices = order[duplicate_rank < k + np.diff(run_offsets(ids)).max()]
    return ids[keep_indices], vectors[keep_indices]
