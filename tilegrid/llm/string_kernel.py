"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks.

Each word is represented as a vector of its three-character subsequences, including boundary
markers. An occurrence is weighted by ``DECAY`` raised to the number of skipped characters, which
makes the kernel robust to insertions and deletions. Occurrences that skip more than
``MAX_SKIPPED`` are pruned to keep the cost linear in word length. The kernel is the squared cosine
similarity; squaring stops small scores from unrelated words from accumulating over a sentence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from tilegrid.llm.arrays import expand_run_lengths, run_offsets, split_by_size

DECAY = 0.75
MAX_SKIPPED = 2

_CHARACTERS_PER_BATCH = 2**13
_FEATURE_BITS = 40
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LandmarkIndex:
    """Inverted index from subsequences to landmark words, for batch kernel evaluation."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        word_ids, features, weights = _unit_vectors(self.words)
        order = np.argsort(features, kind="stable")
        self._offsets = run_offsets(features[order])
        self._features = pd.Index(features[order][self._offsets[:-1]])
        self._owners = word_ids[order]
        self._weights = weights[order]

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return kernel values in [0, 1], with one row per word and one column per landmark."""
        return np.vstack([np.empty((0, len(self.words))), *self._kernel_blocks(words)])

    def combine(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` without materializing the full matrix."""
        return np.concatenate(
            [[], *(block @ coefficients for block in self._kernel_blocks(words))]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix mapping kernel rows to features whose dot products approximate it."""
        eigvals, eigvecs = np.linalg.eigh(self.kernel(self.words))
        return eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])

    def _kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        sizes = np.array([len(word) + 2 for word in words])
        for span in split_by_size(sizes, _CHARACTERS_PER_BATCH):
            word_ids, features, weights = _unit_vectors(words[span])
            feature_idx = self._features.get_indexer(features)
            matched = np.flatnonzero(feature_idx >= 0)
            starts = self._offsets[feature_idx[matched]]
            match_idx, offset = expand_run_lengths(
                self._offsets[feature_idx[matched] + 1] - starts
            )
            query_idx = matched[match_idx]
            posting_idx = starts[match_idx] + offset
            shape = (span.stop - span.start, len(self.words))
            flat_idx = word_ids[query_idx] * shape[1] + self._owners[posting_idx]
            cosines = np.bincount(
                flat_idx,
                weights[query_idx] * self._weights[posting_idx],
                shape[0] * shape[1],
            )
            yield np.square(cosines).reshape(shape)


def _unit_vectors(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalized vectors as word indices, subsequence hashes and weights."""
    delimited = "".join(f"<{word}>" for word in words)
    codes = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids, _ = expand_run_lengths(
        np.array([len(word) + 2 for word in words], np.int64)
    )
    entries = []
    for second, third in combinations(range(1, MAX_SKIPPED + 3), 2):
        first = np.flatnonzero(word_ids[:-third] == word_ids[third:])
        trigrams = (
            codes[first] << 42 | codes[first + second] << 21 | codes[first + third]
        )
        features = (trigrams * _HASH_MULTIPLIER >> (64 - _FEATURE_BITS)).view(np.int64)
        # Pack word index, subsequence and gap into one integer so a single sort groups occurrences.
        entries.append((word_ids[first] << _FEATURE_BITS | features) << 3 | (third - 2))
    entries = np.sort(np.concatenate(entries))
    starts = run_offsets(entries >> 3)[:-1]
    weights = np.add.reduceat((DECAY ** np.arange(8))[entries & 7], starts)
    word_ids, features = np.divmod(entries[starts] >> 3, 2**_FEATURE_BITS)
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
