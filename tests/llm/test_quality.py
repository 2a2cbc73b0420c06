import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, create_labels_df
from tests.support import collect_sorted_rows, read_table_rows
from tilegrid.llm import queries
from tilegrid.llm.additive import fit_additive_model
from tilegrid.llm.quality import fit_quality_classifier
from tilegrid.llm.samples import labelled_sample


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(3000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    train_data = features[:2000], labels[:2000], np.ones(2000)
    main_effects_model, pairwise_model = (
        fit_additive_model(*train_data, 40, n_pairs) for n_pairs in (0, 1)
    )
    is_correct = [
        (m.probabilities(features[2000:]) > 0.5) == labels[2000:]
        for m in (main_effects_model, pairwise_model)
    ]
    assert pairwise_model.tables.keys() - main_effects_model.tables.keys() == {(1, 3)}
    assert is_correct[0].mean() < 0.6 and is_correct[1].mean() > 0.95


def test_lookup_table_learns_feature_shape_function():
    features = np.linspace(0, 1, 1000)[:, None]
    model = fit_additive_model(
        features, abs(features[:, 0] - 0.5) < 0.2, np.ones(1000), 60, 0
    )
    low, middle, high = model.tables[(0,)][
        model.bins(np.array([[0.1], [0.5], [0.9]]))[0]
    ]
    assert low < -2 and middle > 2 and high < -2


def test_sample_is_bounded_and_weighted_to_represent_all_labels(spark):
    docs = create_docs_df(spark, [(i, "text") for i in range(1000)] * 2)
    labels = create_labels_df(spark, [(i, int(i < 10)) for i in range(2000)])
    sample_counts_df = (
        labelled_sample(docs, labels, 2, 100).groupBy("label", "weight").count()
    )
    assert collect_sorted_rows(sample_counts_df) == [(0, 990 / 50, 50), (1, 1.0, 10)]


def test_handles_edge_case_rows(spark):
    docs = create_docs_df(spark, [(1, "very long text. " * 200_000), *EDGE_CASE_DOCS])
    labels = [
        (1, 1),
        (900, 0),
        (901, 0),
        (902, None),
        (903, 7),
        (None, 1),
        (905, 1),
        (905, 0),
    ]
    score_col = fit_quality_classifier(docs, create_labels_df(spark, labels)).score()
    actual = collect_sorted_rows(docs.select("doc_id", score_col))
    assert len(actual) == docs.count() and all(0 < score < 1 for _, score in actual)
    assert dict(actual)[900] == dict(actual)[901] < 0.5 < dict(actual)[905]


def test_handles_empty_input(spark):
    score_col = fit_quality_classifier(
        create_docs_df(spark, []), create_labels_df(spark, [])
    ).score()
    assert create_docs_df(spark, []).select(score_col).isEmpty()
    assert collect_sorted_rows(
        create_docs_df(spark, [(1, "text")]).select(score_col)
    ) == [(pytest.approx(0.5),)]


def test_query_predicts_held_out_labels(spark, larger_sample):
    labels = {row[0]: row[1] for row in read_table_rows(larger_sample, "labels")}
    actual = queries.quality_scores(spark, larger_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in actual
        if r.held_out and r.doc_id in labels
    ]
    assert len(actual) == 1000 and np.mean(is_correct) > 0.97
