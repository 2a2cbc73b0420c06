import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text
from tests.support import collect_sorted_rows, read_table_rows
from tilegrid.llm import queries
from tilegrid.llm.domains import (
    DomainClassifier,
    fit_domain_classifier,
    trigram_features,
)
from tilegrid.llm.mixing import fit_mixture

DIALECTS = {
    "north": ["sk", "ri", "yl"],
    "south": ["ma", "lo", "ne"],
    "east": ["zu", "qi", "wo"],
}


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id BIGINT, domain STRING")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    domains = rng.choices(list(DIALECTS), [7, 2, 1], k=400)
    return domains, [
        generate_text(rng, rng.randint(5, 80), DIALECTS[domain]) for domain in domains
    ]


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    domains, texts = corpus
    invalid_labels = [(0, None), (1, "west"), (None, "east")]
    labels = create_labels_df(spark, [*enumerate(domains[:200]), *invalid_labels])
    return fit_domain_classifier(
        create_docs_df(spark, enumerate(texts)), labels, list(DIALECTS), 60
    )


def test_classifier_predicts_domains_of_unseen_texts(classifier, corpus):
    domains, texts = (column[200:] for column in corpus)
    posteriors = classifier.posteriors([text.encode() for text in texts])
    assert [classifier.domains[index] for index in posteriors.argmax(axis=1)] == domains


def test_mixture_meets_targets_with_soft_assignments(spark, classifier, corpus):
    low_confidence_classifier = DomainClassifier(
        classifier.domains, classifier.coefficients / 5
    )
    docs = create_docs_df(spark, enumerate(corpus[1]))
    mixture = fit_mixture(
        docs,
        low_confidence_classifier,
        {"north": 2, "south": 2, "east": 1},
        total_tokens=10_000,
    )
    plan = collect_sorted_rows(mixture.plan(docs))
    _, n_tokens, posteriors, rates, n_copies = map(np.array, zip(*plan, strict=True))
    assert posteriors.max() < 0.95 and len(mixture.path.residuals) > 2
    assert (rates * n_tokens) @ posteriors == pytest.approx(
        [4000, 4000, 2000], rel=0.005
    )
    assert (rates * n_tokens) @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )
    assert (n_copies * n_tokens) @ posteriors == pytest.approx(
        [4000, 4000, 2000], rel=0.2
    )
    assert rates.min() >= 0 and np.abs(n_copies - rates).max() < 1


def test_sampling_rates_stay_within_bounds_for_infeasible_target(
    spark, classifier, corpus
):
    docs = create_docs_df(spark, enumerate(corpus[1]))
    mixture = fit_mixture(docs, classifier, {"east": 1}, max_rate=2)
    rates = [
        rate for _, rate in collect_sorted_rows(mixture.plan(docs), "doc_id", "rate")
    ]
    assert rates == pytest.approx(
        [2 * (domain == "east") for domain in corpus[0]], abs=0.05
    )
    assert mixture.expected["east"] < mixture.targets["east"] / 2
    with pytest.raises(ValueError, match="knows only"):
        fit_mixture(docs, classifier, {"west": 1})


def test_upsamples_rare_language_and_logs_missing_language(spark, caplog):
    rng = random.Random(0)
    syllables = dict(zip(["en", "de", "fr"], DIALECTS.values(), strict=True))
    languages = ["en"] * 300 + ["de"] * 190 + ["fr"] * 10
    rows = [
        (i, generate_text(rng, 60, syllables[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    language_counts = Counter(
        row.lang for row in queries.language_mixture(docs).resample(docs).collect()
    )
    shares = {
        language: n_copies / len(rows) for language, n_copies in language_counts.items()
    }
    assert shares == pytest.approx({"en": 0.5, "de": 0.25, "fr": 0.25}, abs=0.04)
    assert "no document has the languages ['es']" in caplog.text


def test_reports_missed_target(spark, classifier, corpus, caplog):
    docs = create_docs_df(spark, enumerate(corpus[1]))
    mixture = fit_mixture(docs, classifier, {"east": 1}, max_rate=2)
    assert (
        mixture.gaps()["east"] == mixture.expected["east"] - mixture.targets["east"] < 0
    )
    assert "miss their targets" in caplog.text


def test_resamples_edge_case_rows_according_to_plan(spark, classifier, corpus):
    docs = create_docs_df(
        spark, [*enumerate(corpus[1][:50]), (800, "skri " * 500_000), *EDGE_CASE_DOCS]
    )
    mixture = fit_mixture(docs, classifier, dict.fromkeys(DIALECTS, 1), max_steps=3)
    plan = collect_sorted_rows(mixture.plan(docs), "doc_id", "n_copies")
    resampled_df = mixture.resample(docs)
    assert len(plan) == docs.count() and resampled_df.dtypes == docs.dtypes
    expected_counts = Counter(
        (doc_id,) for doc_id, n_copies in plan for _ in range(n_copies)
    )
    assert Counter(collect_sorted_rows(resampled_df, "doc_id")) == expected_counts


def test_handles_empty_input(spark):
    docs = create_docs_df(spark, [])
    untrained_classifier = fit_domain_classifier(
        docs, create_labels_df(spark, []), ["a", "b"]
    )
    assert untrained_classifier.posteriors([b"text"]).tolist() == [[0.5, 0.5]]
    mixture = fit_mixture(docs, untrained_classifier, {"a": 1})
    assert mixture.expected == {"a": 0, "b": 0} and mixture.resample(docs).isEmpty()


def test_query_matches_target_weights_for_ground_truth_languages(spark, sample):
    language_by_doc = {row[0]: row[2] for row in read_table_rows(sample, "documents")}
    token_counts = Counter()
    for row in queries.mixture_rates(spark, sample).collect():
        token_counts[language_by_doc.pop(row.doc_id)] += row.rate * row.n_tokens
    shares = {
        language: n_tokens / token_counts.total()
        for language, n_tokens in token_counts.items()
    }
    assert not language_by_doc and shares == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.01
    )


def test_features_are_independent_of_chunk_boundaries():
    texts = [
        generate_text(random.Random(0), 30).upper().encode()[:size]
        for size in range(40)
    ]
    with patch("tilegrid.llm.domains._TRIGRAMS_PER_PASS", 5):
        chunked_features = trigram_features(texts)
    assert (chunked_features == trigram_features(texts)).all()
