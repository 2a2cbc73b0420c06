"""An interpretable quality classifier: an additive model over document-level text statistics."""

from __future__ import annotations

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tilegrid.llm.additive import AdditiveModel, fit_additive_model
from tilegrid.llm.arrays import pack_rows, run_offsets
from tilegrid.llm.samples import labelled_sample, training_arrays
from tilegrid.llm.texts import apply_text_udf, word_hashes

_BYTE_CLASSES = {
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "non_ascii_share": bytes(range(128, 256)),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@^_~\\",
    "markup_share": b"|<>{}[]",
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)

FEATURES = [
    *_BYTE_CLASSES,
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "finished_line_share",
    "compressed_share",
]


@dataclass(frozen=True)
class QualityClassifier:
    """Text quality classifier backed by an additive ``model`` with inputs in ``FEATURES`` order."""

    model: AdditiveModel

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Null text is treated as empty."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(self.model.probabilities(text_features(texts)))

        return apply_text_udf(score_batch, "double")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_cycles: int = 60,
    n_pairs: int = 6,
) -> QualityClassifier:
    """Train a binary text quality classifier.

    See :func:`labelled_sample` for how null and duplicate labels and ids are handled. If there are
    no labels, every text scores 0.5.

    Args:
        labels: ``doc_id`` and ``label``, 1 for high quality and 0 for low quality.
        max_rows: Maximum number of labelled documents whose features are collected for training.
        n_cycles: Number of trees in each of the model's lookup tables.
        n_pairs: Number of feature pairs that get an interaction table.
    """
    features = apply_text_udf(
        lambda texts: pack_rows(text_features(texts)), "array<double>"
    )
    sample = labelled_sample(docs, labels, 2, max_rows).withColumn("features", features)
    training_data = training_arrays(sample, len(FEATURES))
    return QualityClassifier(fit_additive_model(*training_data, n_cycles, n_pairs))


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    return np.array(
        [[*_byte_class_ratios(text), *_structural_features(text)] for text in texts]
    )


def _byte_class_ratios(text: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return _BYTE_CLASS_MATRIX @ counts / max(len(text), 1)


def _structural_features(text: bytes) -> list[float]:
    words = word_hashes(text.lower())
    frequencies = np.diff(run_offsets(np.sort(words)))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    return [
        math.log1p(len(words)),
        len(text) / n_words,
        len(words) / n_lines,
        len(frequencies) / n_words,
        frequencies.max(initial=0) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        min(len(zlib.compress(text, 1)) / n_bytes, 1),
    ]
