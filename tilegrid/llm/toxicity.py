"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The sentence kernel is a sum of word kernels (see ``string_kernel``). The Nyström method
approximates it with explicit features: whitened kernel values against a few hundred landmark words.
The decision function then reduces to a sum of per-word scores, which each worker computes once.

A labelled text may contain one or more sentences. All sentences in a clean text are clean, and a
toxic text contains at least one toxic sentence. Training uses multiple-instance learning (Andrews
et al., 2002), alternating between selecting each text's highest-scoring sentences and refitting the
model on them. The data is augmented by perturbing the highest-scoring word of each toxic sentence.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from tilegrid.llm.arrays import sigmoid
from tilegrid.llm.cluster import broadcast_with_code, stored
from tilegrid.llm.linear import decision_function, fit_logistic, fit_svm
from tilegrid.llm.samples import labelled_sample
from tilegrid.llm.sentences import Sentences
from tilegrid.llm.string_kernel import LandmarkIndex
from tilegrid.llm.texts import WordCache, apply_text_udf
from tilegrid.operators.joins import lookup
from tilegrid.operators.ordering import top_per_group

# Limits on the training data collected per labelled text. They do not apply to scoring.
MAX_CANDIDATE_SENTENCES = 4
MAX_CANDIDATE_WORDS = 5

_CALIBRATION_RIDGE = 0.01
_SENTENCES_PER_BLOCK = 512

Sentence = tuple[str, ...]


class SentenceKernelModel:
    """A kernel expansion over landmarks. A sentence is toxic if its margin is positive."""

    def __init__(
        self, landmarks: LandmarkIndex, coefficients: np.ndarray, intercept: float
    ) -> None:
        self.landmarks = landmarks
        self.coefficients = coefficients
        self.intercept = intercept
        self._cache = WordCache(
            lambda words: pa.array(landmarks.combine(words, coefficients))
        )
        margins = self.word_margins([tuple(landmarks.words)])
        self._suspect_words = [word for word, margin in margins.items() if margin > 0]

    def word_margins(self, sentences: Iterable[Sentence]) -> dict[str, float]:
        """Return each distinct word's contribution to the sentence margin."""
        words = sorted(set().union(*sentences))
        return dict(
            zip(words, self.landmarks.combine(words, self.coefficients), strict=True)
        )

    def margins(self, sentences: list[Sentence]) -> np.ndarray:
        word_margins = self.word_margins(sentences)
        return (
            np.array([sum(map(word_margins.get, words)) for words in sentences])
            + self.intercept
        )

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        sentences, margins = self._read(texts)
        bounds = pairwise(sentences.text_offsets.tolist())
        return np.array(
            [
                _calibration_features(margins[start:end], end - start)
                for start, end in bounds
            ]
        )

    def suspects(self, texts: list[bytes]) -> pa.Array:
        """Return each text's ``n_sentences`` and top sentences (``worst``) by descending margin."""
        (sentences, margins), candidates = self._read(texts), []
        for start, end in pairwise(sentences.text_offsets.tolist()):
            top_indices = (
                start
                + np.argsort(-margins[start:end], kind="stable")[
                    :MAX_CANDIDATE_SENTENCES
                ]
            )
            candidates.append(
                (end - start, [sentences.words_of(i, i + 1) for i in top_indices])
            )
        fields = {"n_sentences": pa.int64(), "worst": pa.list_(pa.list_(pa.string()))}
        return pa.array(candidates, pa.struct(fields))

    def _read(self, texts: list[bytes]) -> tuple[Sentences, np.ndarray]:
        sentences = Sentences(texts, self._suspect_words)
        return (
            sentences,
            sentences.sums(self._cache(sentences.words).to_numpy()) + self.intercept,
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A broadcast :class:`SentenceKernelModel` with logistic calibration of its margins."""

    machine: Broadcast
    calibration: np.ndarray

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text is one empty sentence."""

        def score(texts: list[bytes]) -> pa.Array:
            return pa.array(
                sigmoid(
                    decision_function(
                        self.calibration, self.machine.value.evidence(texts)
                    )
                )
            )

        return apply_text_udf(score, "double")


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    n_landmarks: int = 384,
    cost: float = 0.3,
    n_iterations: int = 3,
) -> ToxicityClassifier:
    """Train a binary classifier on toxic and clean texts.

    Null and duplicate labels and ids are handled by :func:`labelled_sample`. If either class is
    missing, every text scores the smoothed fraction of toxic labels, or 0.5 if there are no labels.

    Args:
        labels: ``doc_id`` and ``label``, 1 for toxic and 0 for clean.
        max_rows: Maximum number of labelled texts used for training.
        n_landmarks: Number of landmark words. Two thirds are typical of toxic texts and the rest
            are hard negatives, meaning similar words from clean texts.
        cost: SVM penalty for margin violations.
        n_iterations: Number of rounds of selecting candidate sentences and refitting the model.
    """
    sample = labelled_sample(docs, labels, 2, max_rows)
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        empty_model = broadcast_with_code(
            docs.sparkSession, SentenceKernelModel(LandmarkIndex([]), np.zeros(0), 0.0)
        )
        return ToxicityClassifier(empty_model, np.array([0, 0, 0, np.log(odds)]))
    model = _fit_initial_model(sample, 2 * n_landmarks // 3)
    clean = set()
    for iteration in range(n_iterations):
        examples = _collect_examples(sample, model)
        clean.update(example.worst[0] for example in examples if not example.label)
        toxic = {example.worst[0] for example in examples if example.label}
        # The initial model includes spurious words, so use only its top sentence for each text.
        toxic = sorted(
            toxic.union(_mine_toxic_sentences(examples, model) if iteration else [])
            - {()}
        )
        landmarks = (
            model.landmarks
            if iteration
            else _add_hard_negative_landmarks(model, clean, n_landmarks)
        )
        toxic += _inject_into_clean_sentences(
            _perturb_sentences(toxic, model), sorted(clean)
        )
        model = _fit_kernel_model(landmarks, sorted(clean), toxic, cost)
    calibration = _calibrate(_collect_examples(sample, model), model)
    return ToxicityClassifier(
        broadcast_with_code(docs.sparkSession, model), calibration
    )


@dataclass(frozen=True)
class _TrainingExample:
    label: int
    weight: float
    n_sentences: int
    worst: list[Sentence]


def _fit_initial_model(sample: DataFrame, n_words: int) -> SentenceKernelModel:
    """Build an initial model from the words most associated with toxic texts.

    Each text votes for only a few words, so near-duplicate texts cannot dominate the landmarks.
    """
    words = explode(apply_text_udf(_distinct_words, "array<string>")).alias("word")
    doc_words = stored(sample.select("doc_id", "label", words))
    odds = doc_words.groupBy("word").agg(
        expr("(sum(label) - 0.5D) / (sum(1 - label) + 1) AS odds")
    )
    candidates = lookup(
        doc_words.filter("label = 1"), odds.filter("odds > 0"), ["word"], "inner"
    )
    top_words = (
        top_per_group(
            candidates, MAX_CANDIDATE_WORDS, [-col("odds"), "word"], ["doc_id"]
        )
        .groupBy("word", "odds")
        .agg(expr("sum(odds / rank) AS votes"))
        .orderBy(F.round("votes", 6).desc(), "word")
        .take(n_words)
    )
    landmarks = LandmarkIndex([row.word for row in top_words])
    return SentenceKernelModel(
        landmarks, np.log1p([row.odds for row in top_words]), 0.0
    )


def _add_hard_negative_landmarks(
    model: SentenceKernelModel, clean: set[Sentence], n_words: int
) -> LandmarkIndex:
    """Extend the model's landmarks with the words that add most to the margins of clean sentences."""
    word_counts = Counter(word for sentence in clean for word in sentence)
    total_margins = {
        word: word_counts[word] * margin
        for word, margin in model.word_margins(clean).items()
    }
    ranked = [
        *model.landmarks.words,
        *sorted(total_margins, key=total_margins.get, reverse=True),
    ]
    return LandmarkIndex(list(dict.fromkeys(ranked))[:n_words])


def _collect_examples(
    sample: DataFrame, model: SentenceKernelModel
) -> list[_TrainingExample]:
    broadcast_model = broadcast_with_code(sample.sparkSession, model)
    schema = "n_sentences BIGINT, worst ARRAY<ARRAY<STRING>>"
    candidates = sample.withColumn(
        "found",
        apply_text_udf(lambda texts: broadcast_model.value.suspects(texts), schema),
    )
    rows = sorted(candidates.select("doc_id", "label", "weight", "found.*").collect())
    return [
        _TrainingExample(*row[1:-1], [tuple(words) for words in row.worst])
        for row in rows
    ]


def _mine_toxic_sentences(
    examples: list[_TrainingExample], model: SentenceKernelModel
) -> list[Sentence]:
    """Return candidates in toxic texts scoring closer to their text's maximum than to clean texts."""
    clean_p99 = np.quantile(
        model.margins([e.worst[0] for e in examples if not e.label]), 0.99
    )
    pairs = [
        (sentence, e.worst[0]) for e in examples if e.label for sentence in e.worst
    ]
    margins, max_margins = (
        model.margins(list(sentences)) for sentences in zip(*pairs, strict=True)
    )
    return [
        pairs[index][0]
        for index in np.flatnonzero(2 * margins > clean_p99 + max_margins)
    ]


def _perturb_sentences(
    sentences: list[Sentence], model: SentenceKernelModel
) -> list[Sentence]:
    """Insert a random letter into each sentence's top-scoring word and move the word to the front."""
    perturbed = []
    word_margins = model.word_margins(sentences)
    for words in sentences:
        rng = random.Random(" ".join(words))
        index = words.index(max(words, key=word_margins.get))
        offset = rng.randint(1, max(1, len(words[index]) - 1))
        word = (
            words[index][:offset]
            + rng.choice(string.ascii_lowercase)
            + words[index][offset:]
        )
        perturbed.append((word, *words[:index], *words[index + 1 :]))
    return perturbed


def _inject_into_clean_sentences(
    perturbed: list[Sentence], clean: list[Sentence]
) -> list[Sentence]:
    """Prepend each perturbed word to a clean sentence to avoid penalizing its original context."""
    contexts = random.Random(0).choices(clean, k=len(perturbed))
    return [
        (words[0], *context) for words, context in zip(perturbed, contexts, strict=True)
    ]


def _fit_kernel_model(
    landmarks: LandmarkIndex, clean: list[Sentence], toxic: list[Sentence], cost: float
) -> SentenceKernelModel:
    sentences = clean + toxic
    feature_map = landmarks.nystroem_map()
    features = np.empty((len(sentences), feature_map.shape[1]), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BLOCK):
        block = sentences[start : start + _SENTENCES_PER_BLOCK]
        word_to_index = {
            word: index for index, word in enumerate(sorted(set().union(*block)))
        }
        kernel = landmarks.kernel(list(word_to_index))
        sums = [
            kernel[[word_to_index[word] for word in words]].sum(axis=0)
            for words in block
        ]
        features[start : start + len(block)] = np.array(sums) @ feature_map
    solution = fit_svm(features, np.arange(len(sentences)) >= len(clean), cost)
    return SentenceKernelModel(landmarks, feature_map @ solution[:-1], solution[-1])


def _calibrate(
    examples: list[_TrainingExample], model: SentenceKernelModel
) -> np.ndarray:
    """Fit Platt scaling, giving half of each toxic text's weight to a perturbed copy."""
    toxic = sorted(
        {sentence for e in examples if e.label for sentence in e.worst} - {()}
    )
    perturbations = dict(zip(toxic, _perturb_sentences(toxic, model), strict=True))
    sentences = [
        *perturbations.values(),
        *(sentence for e in examples for sentence in e.worst),
    ]
    margins = dict(zip(sentences, model.margins(sentences), strict=True))
    rows = []
    for example in examples:
        perturbed = [
            perturbations.get(sentence, sentence) for sentence in example.worst
        ]
        for variant in (
            variants := [example.worst, perturbed] if example.label else [example.worst]
        ):
            features = _calibration_features(
                np.array([margins[words] for words in variant]), example.n_sentences
            )
            rows.append((features, example.label, example.weight / len(variants)))
    features, labels, weights = map(np.array, zip(*rows, strict=True))
    label_smoothing = 1 / (np.bincount([example.label for example in examples]) + 2)
    targets = np.where(labels, 1 - label_smoothing[1], label_smoothing[0])
    calibration = fit_logistic(
        features, targets, weights / weights.mean(), _CALIBRATION_RIDGE
    )
    # A second toxic sentence must never lower the score, so drop that feature if it would.
    features[:, 1] *= calibration[1] > 0
    return fit_logistic(features, targets, weights / weights.mean(), _CALIBRATION_RIDGE)


def _calibration_features(margins: np.ndarray, n_sentences: int) -> list[float]:
    """Return a text's two largest margins and its log sentence count, to control for length."""
    largest = np.sort(margins)[-2:]
    return [largest[-1], largest[0], np.log(n_sentences)]


def _distinct_words(texts: list[bytes]) -> pa.Array:
    sentences = Sentences(texts)
    words = [sentences.words_of(*bounds) for bounds in pairwise(sentences.text_offsets)]
    return pa.array(words, pa.list_(pa.string()))
