"""Size-limited stratified samples of labelled documents for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, get, lit, pmod, xxhash64

from tilegrid.llm.arrays import unpack_rows
from tilegrid.llm.cluster import stored
from tilegrid.llm.texts import to_utf8_bytes

# Number of histogram bins over the candidate hashes, used to find each class's sampling cutoff.
_N_BINS = 2**13


def labelled_sample(
    docs: DataFrame, labels: DataFrame, n_classes: int, max_rows: int
) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` labelled documents, selected by id hash.

    Each class gets an equal quota so that rare classes are well represented. Rows with a null id or
    a null or out-of-range label are dropped. Rows are deduplicated by id, keeping the largest label
    and the first text in byte order.

    Args:
        labels: ``doc_id`` and ``label``, a class from 0 to ``n_classes - 1``.

    Returns:
        ``doc_id``, ``text`` as bytes, ``label`` and ``weight``, the number of labelled documents
        that the row represents.
    """
    quota = max_rows // n_classes
    if quota < 1:
        raise ValueError("max_rows must allow a row for each class")
    labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").between(0, n_classes - 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labels = stored(labels)
    class_counts = dict(labels.groupBy("label").count().collect())
    class_counts = np.array([class_counts.get(label, 0) for label in range(n_classes)])
    # Scale the hash so that the bins cover about twice each class's quota.
    scaled_hash = (
        pmod(xxhash64("doc_id"), 2**40)
        / 2**40
        * _lookup_by_label((class_counts / quota / 2).clip(1))
    )
    candidates = labels.withColumn("bin", floor(scaled_hash * _N_BINS)).filter(
        col("bin") < _N_BINS
    )
    histogram = np.zeros((n_classes, _N_BINS), np.int64)
    for label, bin_idx, n_rows in candidates.groupBy("label", "bin").count().collect():
        histogram[label, bin_idx] = n_rows
    within_quota = histogram.cumsum(axis=1) <= quota
    weight = _lookup_by_label(
        class_counts / histogram.sum(axis=1, where=within_quota).clip(1)
    )
    sampled = candidates.filter(
        col("bin") < _lookup_by_label(within_quota.sum(axis=1))
    ).withColumn("weight", weight)
    return stored(
        docs.select("doc_id", to_utf8_bytes().alias("text"))
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
    )


def training_arrays(
    sample: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect a sample's ``features``, labels and weights (normalised to mean 1) in id order."""
    table = (
        sample.select("doc_id", "features", "label", "weight")
        .toArrow()
        .sort_by("doc_id")
    )
    weights = table["weight"].to_numpy()
    weights = weights * len(weights) / max(weights.sum(), 1)
    return (
        unpack_rows(table["features"], n_features),
        table["label"].to_numpy(),
        weights,
    )


def _lookup_by_label(values: np.ndarray) -> Column:
    return get(lit(values.tolist()), col("label"))
