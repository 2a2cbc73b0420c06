"""Resample a corpus to target domain weights using soft (probabilistic) domain assignments.

Document ``i`` has ``t[i]`` tokens, posteriors ``p[i]`` and a sampling rate ``r[i]``, its expected
number of copies in the output. The rates solve the nonnegative least-squares problem::

    minimise  sum over domains d of  (sum over i of r[i] t[i] p[i, d]  -  target[d])^2 / supply[d]

by accelerated projected gradient descent, starting from uniform rates. With this weighting, a step
size of 1 is always stable. Each step updates every rate by ``p[i]`` times a small residual vector,
so the residual history determines all rates. A step is therefore one scan with no joins or writes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tilegrid.llm.arrays import pack_rows, unpack_rows
from tilegrid.llm.cluster import stored
from tilegrid.llm.domains import DomainClassifier
from tilegrid.llm.texts import doc_key, apply_text_udf, split_text_blocks

# Report domains that miss their target by more than this fraction of the total output tokens.
GAP_REPORT_THRESHOLD = 0.005


@dataclass(frozen=True)
class RatePath:
    """Gradient step history from which any document's sampling rate can be recomputed."""

    start: float
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = lookahead = np.full(len(posteriors), self.start)
        for step, residual in enumerate(self.residuals):
            projected = np.clip(lookahead - posteriors @ residual, 0, self.max_rate)
            rates, lookahead = projected, _nesterov_extrapolate(rates, projected, step)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain.

    ``expected`` falls short of ``targets`` when the targets are infeasible within the rate bounds.
    """

    classifier: DomainClassifier
    path: RatePath
    supply: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    def gaps(self) -> dict[str, float]:
        """Return expected minus target tokens for domains off by over ``GAP_REPORT_THRESHOLD``."""
        threshold = GAP_REPORT_THRESHOLD * sum(self.targets.values())
        gaps = {
            domain: self.expected[domain] - target
            for domain, target in self.targets.items()
        }
        return {domain: gap for domain, gap in gaps.items() if abs(gap) > threshold}

    def plan(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` for each row.

        ``n_copies`` is the rate stochastically rounded using a hash of the id, text and seed, so
        duplicate rows get the same count.
        """
        with_rates = docs.select(doc_key().alias("doc"), self._rated().alias("rated"))
        return with_rates.select(
            "doc.doc_id", "rated.*", _sample_copy_count(seed).alias("n_copies")
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Replicate each full row ``n_copies`` times (see :meth:`plan`), without a shuffle."""
        with_rates = docs.select(doc_key(), self._rated(), struct("*")).toDF(
            "doc", "rated", "row"
        )
        copies = explode(array_repeat(lit(True), _sample_copy_count(seed)))
        return with_rates.select("row", copies).select("row.*")

    def _rated(self) -> Column:
        def compute_rates(texts: list[bytes]) -> pa.Array:
            posteriors = self.classifier.posteriors(texts)
            columns = [
                _count_tokens(texts),
                pack_rows(posteriors),
                self.path.rates(posteriors),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "posteriors", "rate"]
            )

        return apply_text_udf(
            compute_rates, "n_tokens BIGINT, posteriors ARRAY<DOUBLE>, rate DOUBLE"
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit per-document sampling rates so that expected tokens per domain match ``weights``.

    Tokens are words delimited by ASCII whitespace. All rows count, including duplicates and rows
    with a null id. A text with no tokens has zero weight but still gets a rate from its posteriors.
    Empty input gives zero totals. Missed targets are logged as a warning; see :meth:`Mixture.gaps`.

    Args:
        weights: Relative weight of each classifier domain. Omitted domains get 0.
        total_tokens: Output size in tokens. Defaults to the input size.
        max_rate: Maximum expected number of copies of a document. Unbounded by default.
        tolerance: Stop when a step changes no domain by more than this fraction of the output.
    """
    domain_weights = np.array(
        [weights.get(domain, 0) for domain in classifier.domains], float
    )
    if weights.keys() - set(classifier.domains):
        raise ValueError(f"the classifier knows only the domains {classifier.domains}")
    if (
        (domain_weights < 0).any()
        or not 0 < domain_weights.sum() < math.inf
        or not max_rate > 0
    ):
        raise ValueError(
            "weights must not be negative, and their sum and max_rate positive"
        )

    def compute_memberships(texts: list[bytes]) -> pa.Array:
        columns = [_count_tokens(texts), pack_rows(classifier.posteriors(texts))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors"])

    membership_col = apply_text_udf(
        compute_memberships, "n_tokens BIGINT, posteriors ARRAY<DOUBLE>"
    )
    memberships = stored(docs.select(membership_col.alias("member")).select("member.*"))
    supply = _expected_tokens(memberships, RatePath(1.0, 1.0), len(domain_weights))
    total = supply.sum() if total_tokens is None else total_tokens
    targets = total * domain_weights / domain_weights.sum()
    path = RatePath(
        min(total / max(supply.sum(), 1), max_rate) if supply.any() else 1.0, max_rate
    )
    expected = lookahead = path.start * supply
    for step in range(max_steps):
        residual = np.divide(
            lookahead - targets, supply, np.zeros_like(supply), where=supply > 0
        )
        path = replace(path, residuals=(*path.residuals, residual))
        previous = expected
        expected = _expected_tokens(memberships, path, len(domain_weights))
        if (
            np.abs([expected - previous, expected - lookahead]).max()
            <= tolerance * total
        ):
            break
        lookahead = _nesterov_extrapolate(previous, expected, step)
    token_counts = np.array([supply, targets, expected]).tolist()
    by_domain = [
        dict(zip(classifier.domains, tokens, strict=True)) for tokens in token_counts
    ]
    mixture = Mixture(classifier, path, *by_domain)
    if gaps := mixture.gaps():
        logging.getLogger(__name__).warning(
            "domains miss their targets, in tokens: %s", gaps
        )
    return mixture


def _nesterov_extrapolate(
    previous: np.ndarray, current: np.ndarray, step: int
) -> np.ndarray:
    """Apply Nesterov extrapolation. It is linear, so it works on both rates and token totals."""
    return current + step / (step + 3) * (current - previous)


def _expected_tokens(
    memberships: DataFrame, path: RatePath, n_domains: int
) -> np.ndarray:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.zeros(n_domains)
        for batch in batches:
            posteriors = unpack_rows(batch["posteriors"], n_domains)
            tokens += (
                path.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": np.arange(n_domains), "tokens": tokens})

    partial_sums = memberships.mapInArrow(sum_partition, "domain BIGINT, tokens DOUBLE")
    totals = dict(partial_sums.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])


def _count_tokens(texts: list[bytes]) -> np.ndarray:
    return np.array(
        [sum(len(block.split()) for block in split_text_blocks(text)) for text in texts]
    )


def _sample_copy_count(seed: int) -> Column:
    uniform_draw = pmod(xxhash64("doc", lit(seed)), 2**40) / 2**40
    return floor(col("rated.rate") + uniform_draw).cast("int")
