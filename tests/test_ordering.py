from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import nulls_last, collect_sorted_rows, session_settings
from tilegrid.operators import ordering
from tilegrid.operators.joins import count_rows_per_key, lookup
from tilegrid.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("at_scale")

SCHEMA = "chart INT, number BIGINT, word STRING"
ROW = st.tuples(
    st.sampled_from([None, 1, 1, 1, 2]),
    st.none() | st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3),
    st.none() | st.text("aB\uff5a\U0001f7e6", max_size=2),
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def groups(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_last), lambda row: row[0])
    ]


@pytest.fixture
def many_tasks(spark):
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, conf | {"spark.sql.shuffle.partitions": "32"}):
        yield


def max_partition_fraction(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@few_examples
@given(st.lists(ROW, min_size=60, max_size=120))
def test_row_numbers_match_sort_order_with_nulls_and_duplicates(spark, rows):
    df = materialize(spark.createDataFrame(rows, SCHEMA))
    expected = [(*row, n) for group in groups(rows) for n, row in enumerate(group, 1)]
    assert (
        collect_sorted_rows(ordering.number_rows(df, ["number"], ["chart"])) == expected
    )


@few_examples
@given(st.lists(ROW, min_size=60, max_size=120, unique=True), st.integers(1, 5))
def test_global_positions_are_independent_of_partitioning(spark, rows, n_partitions):
    df = spark.createDataFrame(rows, SCHEMA).repartition(n_partitions)
    expected = [(*row, n) for n, row in enumerate(sorted(rows, key=nulls_last), 1)]
    assert collect_sorted_rows(ordering.with_position(df, df.columns)) == expected


@few_examples
@given(st.lists(ROW, min_size=60, max_size=120))
def test_tied_rows_share_a_dense_rank(spark, rows):
    expected = [
        (*row, rank)
        for group in groups(rows)
        for rank, (_, tied_rows) in enumerate(groupby(group, lambda row: row[1]), 1)
        for row in tied_rows
    ]
    ranked_df = ordering.with_dense_rank(
        spark.createDataFrame(rows, SCHEMA), ["number"], ["chart"]
    )
    assert collect_sorted_rows(ranked_df) == expected


def test_running_totals_and_lag_span_partition_boundaries(spark):
    numbers = [n * n for n in range(200)]
    df = spark.createDataFrame([(1, number, None) for number in numbers], SCHEMA)
    totals_df = ordering.with_running_totals(
        df, {"n": 1, "sum": "number"}, ["number"], ["chart"]
    )
    assert collect_sorted_rows(totals_df, "n", "sum") == list(
        enumerate(accumulate(numbers), 1)
    )
    lagged_df = ordering.with_previous(df, "number", ["chart"])
    assert set(collect_sorted_rows(lagged_df, "previous", "number")) == set(
        pairwise([None, *numbers])
    )


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_per_group_handles_small_and_large_limits(spark, limit):
    df = spark.range(3000).withColumn("chart", col("id") % 2)
    top_df = ordering.top_per_group(df, limit, ["id"], ["chart"])
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (n, n // 2 + 1) for n in range(2 * limit)
    ]


@pytest.mark.parametrize("key", ["id", "7"], ids=["distinct rows", "copies of one row"])
def test_skewed_group_is_distributed_across_partitions(spark, key, many_tasks):
    df = materialize(spark.range(20_000).selectExpr("1 AS chart", f"{key} AS number"))
    assert max_partition_fraction(ordering.number_rows(df, ["number"], ["chart"])) < 0.2


def test_number_rows_handles_duplicates_with_long_sort_keys(spark):
    df = materialize(
        spark.range(300).selectExpr("1 AS chart", "repeat('x', 9000) AS word")
    )
    numbered_df = ordering.number_rows(df, ["word"], ["chart"])
    assert collect_sorted_rows(numbered_df, "position") == [(n,) for n in range(1, 301)]


def test_balanced_range_filters_handle_skewed_and_empty_input(spark):
    df = spark.createDataFrame([(1,)] + [(9,)] * 99, "key BIGINT")
    assert [
        df.filter(predicate).count()
        for predicate in ordering.balanced_range_filters(df, "key", 2)
    ] == [1, 99]
    assert len(ordering.balanced_range_filters(df.limit(0), "key", 4)) == 1


@pytest.mark.parametrize(
    ("how", "n_rows"), [("left", 3000), ("inner", 2000), ("semi", 2000), ("anti", 1000)]
)
def test_salted_join_is_null_safe_and_matches_unsalted_join(spark, how, n_rows):
    df = spark.range(0, 3000, 1, 6).withColumn("key", expr("nullif(id % 3, 0)"))
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one"), (5, "five")], "key BIGINT, s STRING"
    )
    salted_result = collect_sorted_rows(
        lookup(df, lookup_df, ["key"], how, sizes=count_rows_per_key(df, ["key"]))
    )
    assert salted_result == collect_sorted_rows(lookup(df, lookup_df, ["key"], how))
    assert len(salted_result) == n_rows


def test_salting_distributes_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(0, 20_000, 1, 40).selectExpr("IF(id % 10 > 0, 0, id) AS key")
    key_counts_df = count_rows_per_key(df, ["key"])
    assert max_partition_fraction(lookup(df, key_counts_df, ["key"])) > 0.9
    assert (
        max_partition_fraction(lookup(df, key_counts_df, ["key"], sizes=key_counts_df))
        < 0.2
    )


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(spark, many_tasks):
    df = spark.range(0, 20_000, 1, 40).selectExpr("id", "IF(id % 10 > 0, 0, id) AS key")
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with session_settings(spark, skew_join_conf):
        assert (
            max_partition_fraction(lookup(df, count_rows_per_key(df, ["key"]), ["key"]))
            < 0.2
        )
