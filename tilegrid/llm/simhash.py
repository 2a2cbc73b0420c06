"""Near-duplicate detection using SimHash fingerprints and exact tiled comparison.

Distinct fingerprints are grouped into tiles by popcount. Hamming distances between two tiles are
computed with XOR and popcount, skipping tile pairs whose popcounts differ by more than the radius.

Popcount pruning alone is still quadratic. Fingerprints within the radius must also match on one of
``radius + 1`` disjoint bit bands, so they are bucketed by each band before tiling. Bands are just
wide enough to limit a bucket to about ``FINGERPRINTS_PER_BUCKET``. Neither step misses a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
)

from tilegrid.llm.arrays import unpack_lists
from tilegrid.llm.cluster import stored
from tilegrid.llm.texts import doc_key, apply_text_udf, split_text_blocks
from tilegrid.operators.graphs import connected_components, relabel
from tilegrid.operators.joins import lookup, salted_lookup

FINGERPRINTS_PER_BUCKET = 2**14
FINGERPRINTS_PER_TILE = 2**11
HASH_SEED = 42

# Rows of the distance matrix to compute at a time, sized to fit in the CPU cache.
_STRIP_ROWS = 32


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Returns:
        One row per input row (empty for empty input): ``doc_id``, the :func:`fingerprint` as a
        signed integer, and ``component_id``, the group's minimum id, which is null only if every
        id in the group is null. Null texts and texts without words all have fingerprint zero.
    """
    members = _members(docs, shingle_words, radius)
    component_ids = members.groupBy("component").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    labeled = salted_lookup(members, component_ids, ["component"])
    return labeled.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    and arbitrarily among rows with the same id and text.
    """
    first_doc = min_by("doc", struct(isnull("doc.doc_id"), "doc")).alias("doc")
    representatives = (
        _members(docs, shingle_words, radius).groupBy("component").agg(first_doc)
    )
    keyed_rows = docs.select(doc_key().alias("doc"), struct("*").alias("row"))
    return (
        keyed_rows.dropDuplicates(["doc"])
        .join(representatives, "doc", "semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are space-joined and
    weighted by frequency. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in split_text_blocks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + block.lower().split()
        shifted = [words[shift:] for shift in range(shingle_words)]
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if not n_shingles and words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``(a, b)`` that connect ``fingerprint`` values within the Hamming radius.

    Each tile pair emits a spanning forest rather than every matching pair, which yields the same
    connected components.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    tiles = stored(
        _build_tiles(stored(fingerprints.select("fingerprint").distinct()), radius)
    )
    left, right = (
        tiles.toDF("bucket", f"{side}_bits", f"{side}_tile", side)
        for side in ("left", "right")
    )
    candidate_popcount = explode(sequence("left_bits", col("left_bits") + radius))
    candidates = right.groupBy("bucket", "right_bits").agg(
        expr("collect_list(right_tile) tiles")
    )
    # Repartition before exploding, because a skewed bucket produces many candidate pairs per tile.
    tile_pairs = (
        left.withColumn("right_bits", candidate_popcount)
        .join(candidates, ["bucket", "right_bits"])
        .repartition("bucket", "left_bits", "left_tile", "right_bits")
        .withColumn("right_tile", explode("tiles"))
        .filter("left_bits < right_bits OR left_tile <= right_tile")
        .join(right, ["bucket", "right_bits", "right_tile"])
    )
    compare = partial(_compare_tiles, radius=radius)
    return (
        tile_pairs.select("left", "right")
        .mapInArrow(compare, "a BIGINT, b BIGINT")
        .distinct()
    )


def _members(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and connected ``component`` label."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_signed_fingerprints(texts: list[bytes]) -> pa.Array:
        unsigned = np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    fingerprint_col = apply_text_udf(compute_signed_fingerprints, "bigint")
    fingerprints = stored(
        docs.select(doc_key().alias("doc"), fingerprint_col.alias("fingerprint"))
    )
    components = connected_components(find_near_duplicate_edges(fingerprints, radius))
    initial_labels = fingerprints.withColumn("component", col("fingerprint"))
    return stored(relabel(initial_labels, "component", components))


def _build_tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Group distinct fingerprints into tiles keyed by ``bucket``, popcount and tile number."""
    band_bits = 64 // (radius + 1)
    key_bits = min(
        band_bits, (fingerprints.count() // FINGERPRINTS_PER_BUCKET).bit_length()
    )
    buckets = [
        pmod(shiftright("fingerprint", band * band_bits), 2**key_bits)
        + band * 2**key_bits
        for band in range(radius + 1 if key_bits else 1)
    ]
    group_keys = ["bucket", "n_bits"]
    bucketed = fingerprints.select(
        "*", explode(array(*buckets)), bit_count("fingerprint")
    )
    bucketed = bucketed.toDF("fingerprint", *group_keys)
    n_tiles = expr(f"count(*) div {FINGERPRINTS_PER_TILE} + 1 AS n_tiles")
    return (
        lookup(bucketed, bucketed.groupBy(*group_keys).agg(n_tiles), group_keys)
        .groupBy(*group_keys, expr("pmod(xxhash64(fingerprint), n_tiles) AS tile"))
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*map(unpack_lists, batch.columns), strict=True):
            within_radius = np.empty((len(left), len(right)), bool)
            for start in range(0, len(left), _STRIP_ROWS):
                strip = slice(start, start + _STRIP_ROWS)
                differing_bits = (left[strip, None] ^ right).view(np.uint64)
                np.less_equal(
                    np.bitwise_count(differing_bits), radius, out=within_radius[strip]
                )
            rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
            is_distinct = left[rows] != right[columns]
            if is_distinct.any():
                yield _build_spanning_forest(
                    left[rows[is_distinct]], right[columns[is_distinct]]
                )


def _build_spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce edges ``(a, b)`` to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})
