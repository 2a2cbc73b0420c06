import random
import string
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    create_labels_df,
    generate_text,
)
from tests.support import collect_sorted_rows, read_table_rows
from tilegrid.llm import queries
from tilegrid.llm.sentences import Sentences
from tilegrid.llm.string_kernel import DECAY, MAX_SKIPPED, LandmarkIndex
from tilegrid.llm.toxicity import SentenceKernelModel, fit_toxicity_classifier

# Synthetic insults, and obfuscated variants that simulate filter evasion.
INSULTS = ["snurglewit", "froblack", "dwimpsy"]
OBFUSCATED_INSULTS = [
    "snurgxlewit",
    "frooblack",
    "d.w.i.m.p.s.y",
    "f r o b l a c k",
    "SNURGL3WIT",
]
OBFUSCATED_INSULTS += ["dw*impsy", "5nurgl3w17", "fr0bl4ck", "dw1mp$y"]
WORDS = st.lists(
    st.text("abé\U0001d4d0", min_size=1, max_size=9), min_size=1, max_size=5
)


def reference_kernel(first, second):
    def vectorize(word):
        padded, weights = f"<{word}>", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return weights

    def dot(a, b):
        return sum(weight * vectorize(b)[key] for key, weight in vectorize(a).items())

    return dot(first, second) ** 2 / dot(first, first) / dot(second, second)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [
        f"{generate_text(rng, 5)} {rng.choice(INSULTS) * label} {generate_text(rng, 5)}"
        for label in labels
    ]
    edge_case_labels = [
        (900, 0),
        (901, 1),
        (902, None),
        (None, 1),
        (905, 0),
        (905, 0),
        (999, 1),
    ]
    return fit_toxicity_classifier(
        create_docs_df(spark, [*enumerate(texts), *EDGE_CASE_DOCS]),
        create_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
    )


def score_texts(spark, classifier, texts):
    scored = create_docs_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score()
    )
    return np.array([score for _, score in collect_sorted_rows(scored)])


@given(WORDS, WORDS)
def test_kernel_matches_reference(words, landmark_words):
    landmarks = LandmarkIndex(landmark_words)
    expected = np.array(
        [
            [reference_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.kernel(words) == pytest.approx(expected)
    features, landmark_features = (
        landmarks.kernel(batch) @ landmarks.nystroem_map()
        for batch in (words, landmark_words)
    )
    assert features @ landmark_features.T == pytest.approx(expected, abs=1e-2)


def test_sentences_contain_distinct_normalized_words():
    sentences = Sentences([b"One, t-w-o one. s p a m\nlast", b"", b"word " * 20])
    assert sentences.text_offsets.tolist() == [0, 3, 4, 6]
    words = [sentences.words_of(index, index + 1) for index in range(6)]
    assert words == [["one", "two"], ["spam"], ["last"], [], ["word"], ["word"]]


def test_compound_words_yield_joined_and_split_tokens_and_long_words_are_chunked():
    sentences = Sentences([b"a/eggs/spam", b"x" * 64 + b"end", b"next"])
    assert sentences.text_offsets.tolist() == [0, 1, 2, 3]
    words = [sentences.words_of(index, index + 1) for index in range(3)]
    assert words == [["aeggsspam", "eggs", "spam"], ["end", "x" * 64], ["next"]]


def test_adds_decoded_leetspeak_variants_except_for_numbers_and_codes():
    sentences = Sentences([b"5p4m", b"(egg$)!", b"$1057", b"x1y2"])
    words = [sentences.words_of(index, index + 1) for index in range(4)]
    assert words == [["pm", "spam"], ["egg", "eggs"], [], ["xy"]]


def test_peak_memory_is_bounded_for_text_without_spaces():
    text = "".join(
        random.Random(0).choices(string.ascii_lowercase, k=1_000_000)
    ).encode()
    model = SentenceKernelModel(LandmarkIndex(INSULTS), np.ones(len(INSULTS)), 0.0)
    tracemalloc.start()
    model.evidence([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 * len(text)


def test_detects_insults_in_punctuation_delimited_text(spark, classifier):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}"
        for word in [*INSULTS, "", "", ""]
    ]
    scores = score_texts(
        spark, classifier, [text.replace(" ", sep) for text in texts for sep in ",/_"]
    )
    assert scores[:9].min() > 0.5 and scores[9:].max() < 0.1


def test_detects_obfuscated_insults_without_false_positives(spark, classifier):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}"
        for word in INSULTS + OBFUSCATED_INSULTS
    ]
    assert score_texts(spark, classifier, toxic).min() > 0.5
    assert (
        score_texts(
            spark, classifier, [generate_text(rng, 10) for _ in range(200)]
        ).max()
        < 0.1
    )


def test_detects_insults_split_by_spaces_at_any_position(spark, classifier):
    rng = random.Random(4)
    variants = [
        f"{word[:pos]} {word[pos:]}" for word in INSULTS for pos in range(1, len(word))
    ]
    variants += [f"{word[:2]} {word[2:5]} {word[5:]}" for word in INSULTS]
    texts = [
        f"{generate_text(rng, 4)} {variant} {generate_text(rng, 4)}"
        for variant in variants
    ]
    assert score_texts(spark, classifier, texts).min() > 0.5


def test_word_fragments_are_not_merged_across_sentences_or_texts():
    sentences = Sentences([b"am sp am", b"sp. am sp", b"am sp"], ["spam"])
    words = [sentences.words_of(index, index + 1) for index in range(4)]
    assert words == [["am", "sp", "spam"], ["sp"], ["am", "sp"], ["am", "sp"]]


def test_edge_case_rows_and_insults_at_end_of_long_text(spark, classifier):
    long_text = generate_text(random.Random(2), 400_000)
    texts = [
        f"{long_text} {' '.join(INSULTS)}",
        long_text,
        *[text for _, text in EDGE_CASE_DOCS],
    ]
    scores = score_texts(spark, classifier, texts)
    assert scores[0] > 0.5 and scores[1:].max() < 0.3 and scores[2] == scores[3]


def test_empty_input(spark):
    empty_classifier = fit_toxicity_classifier(
        create_docs_df(spark, []), create_labels_df(spark, [])
    )
    assert score_texts(spark, empty_classifier, []).size == 0
    assert score_texts(spark, empty_classifier, ["text", None]).tolist() == [0.5, 0.5]


def test_training_on_texts_without_words_yields_neutral_score(spark):
    docs = create_docs_df(spark, [(0, None), (1, "42!")])
    labels = create_labels_df(spark, [(0, 0), (1, 1)])
    assert score_texts(
        spark, fit_toxicity_classifier(docs, labels), ["text"]
    ) == pytest.approx([0.5])


def test_query_predicts_held_out_labels(spark, larger_sample):
    labels = {row[0]: row[2] for row in read_table_rows(larger_sample, "labels")}
    actual = queries.toxicity_scores(spark, larger_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert (
        len(actual) == 1000
        and confusion[0, 1] <= 1
        and confusion[1, 1] > 1.5 * confusion[1, 0]
    )
