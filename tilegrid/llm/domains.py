"""Domain classifier that predicts a probability distribution over domains for each text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tilegrid.llm.arrays import pack_rows
from tilegrid.llm.linear import decision_function, fit_softmax, softmax
from tilegrid.llm.samples import labelled_sample, training_arrays
from tilegrid.llm.texts import apply_text_udf

FEATURE_BITS = 10

_TEXTS_PER_BATCH = 1024
_TRIGRAMS_PER_PASS = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on the hashed byte trigrams of a whole text."""

    domains: tuple[str, ...]
    coefficients: np.ndarray

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's probabilities over ``domains``. Each row sums to 1."""
        starts = range(0, len(texts), _TEXTS_PER_BATCH)
        batches = (
            trigram_features(texts[start : start + _TEXTS_PER_BATCH])
            for start in starts
        )
        return np.vstack(
            [
                softmax(decision_function(self.coefficients, features))
                for features in batches
            ]
        )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, domains: Sequence[str], max_rows: int = 4000
) -> DomainClassifier:
    """Fit a domain classifier from a table of document labels.

    Labels that are null or not in ``domains`` are ignored; see :func:`labelled_sample` for null and
    duplicate ids. A domain with no labelled examples gets a posterior of 0. If no domain has any,
    the posterior is uniform.

    Args:
        labels: DataFrame with ``doc_id`` and ``domain`` columns.
        max_rows: Maximum number of labelled documents whose features are collected for fitting.
    """
    label = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    encoded_labels = labels.select("doc_id", label.alias("label"))
    features = apply_text_udf(
        lambda texts: pack_rows(trigram_features(texts)), "array<float>"
    )
    sample = labelled_sample(docs, encoded_labels, len(domains), max_rows)
    sample = sample.withColumn("features", features)
    examples, classes, weights = training_arrays(sample, 2**FEATURE_BITS)
    coefficients = np.zeros((2**FEATURE_BITS + 1, len(domains)))
    if len(examples):
        coefficients = fit_softmax(examples, classes, weights, len(domains))
        coefficients[-1, ~np.isin(range(len(domains)), classes)] = -np.inf
    return DomainClassifier(tuple(domains), coefficients)


def trigram_features(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of hashed trigram frequencies, normalised for text length."""
    counts = np.zeros((len(texts), 2**FEATURE_BITS), np.float32)
    for row, text in enumerate(texts):
        for start in range(0, len(text), _TRIGRAMS_PER_PASS):
            block = text[start : start + _TRIGRAMS_PER_PASS + 2].lower()
            codes = np.frombuffer(block, np.uint8).astype(np.uint32)
            hashes = (
                codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
            ) * _HASH_MULTIPLIER
            counts[row] += np.bincount(
                hashes >> (32 - FEATURE_BITS), minlength=2**FEATURE_BITS
            )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))
