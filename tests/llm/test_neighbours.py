import math
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows
from tilegrid.llm import neighbours, queries
from tilegrid.llm.neighbours import QuantizedTile, nearest_neighbours


def create_vectors_df(spark, rows):
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def brute_force_knn(query_rows, candidates, k):
    return [
        (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
        for query_id, query in sorted(query_rows)
        for rank, (distance, vec_id) in enumerate(
            sorted((math.dist(query, v), i) for i, v in candidates if i != query_id)[
                :k
            ],
            start=1,
        )
    ]


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_distance_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(60, width)) * 10.0 ** rng.integers(-6, 6, (60, 1))
    tile = QuantizedTile(np.arange(60), vectors)
    lower, upper = tile.distance_bounds(tile)
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    assert (upper - lower < 0.03 * np.add.outer(norms, norms)).all()


def test_multiple_blocks_with_duplicates_and_ties_match_brute_force(spark):
    rng = np.random.default_rng(0)
    dense_cluster = 100 + rng.normal(size=(100, 6)) * 1e-4
    vectors = np.concatenate(
        [rng.integers(1, 4, (200, 6)), np.ones((150, 6)), dense_cluster]
    )
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    with patch.multiple(neighbours, NUMBERS_PER_QUERY_BLOCK=100, ROWS_PER_TILE=32):
        result_df = nearest_neighbours(
            create_vectors_df(spark, rows[::7]), create_vectors_df(spark, rows), 5
        )
        assert collect_sorted_rows(result_df) == brute_force_knn(rows[::7], rows, 5)


def test_duplicate_rows_across_partitions_are_ranked_separately(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(60, 3)).tolist()))
    candidates = rows + rows[:1] * 200
    candidates_df = create_vectors_df(spark, candidates).repartition(6)
    with patch.multiple(neighbours, ROWS_PER_TILE=16):
        result_df = nearest_neighbours(create_vectors_df(spark, rows), candidates_df, 5)
        assert collect_sorted_rows(result_df) == brute_force_knn(rows, candidates, 5)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        *[(2, [4.0, 4.0])] * 2,
        (3, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_vectors_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    expected = [(1, 1, 2, 5.0), (1, 2, 2, 5.0), (2, 1, 1, 5.0)]
    assert collect_sorted_rows(nearest_neighbours(df, df)) == expected
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()


def test_query_has_full_recall(spark, sample):
    rows = [row[:2] for row in read_table_rows(sample, "embeddings")]
    expected = brute_force_knn([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert collect_sorted_rows(queries.nearest_embeddings(spark, sample)) == expected
