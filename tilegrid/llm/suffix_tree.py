"""Word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored in Spark tables.

An n-gram is a *context* followed by a word, and may itself be the context of longer n-grams. Its
key is a 64-bit hash of the context and word. A unigram's key is the hash of its word.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, log

from tilegrid.llm.arrays import lengths_to_offsets
from tilegrid.llm.cluster import stored
from tilegrid.operators.joins import salted_lookup, union_all

# End-of-text token. It also precedes the first word as the start-of-text context.
END_TOKEN = 0

# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_MAX_SHORT_WORD_BYTES = 63
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(8)], np.int64)


def build_token_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts after a leading end token, and text offsets that exclude it."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    tokens = np.insert(_hash_words(joined, starts, lengths), word_offsets, END_TOKEN)
    return tokens, word_offsets + np.arange(len(word_offsets))


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word of a padded text in seven-byte blocks, each packed with the remaining length."""
    windows = np.ndarray(len(text) - 7, "<i8", text, strides=(1,))

    def pack_block(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip") | lengths << 56
        )

    keys = hash_contexts(pack_block(starts, lengths))
    pending = np.flatnonzero(lengths > 7)
    for offset in range(7, _MAX_SHORT_WORD_BYTES, 7):
        remaining = lengths[pending] - offset
        keys[pending] = hash_contexts(
            keys[pending] + pack_block(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 7]
    spans = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
    digests = [
        xxhash.xxh3_64_intdigest(text[start : start + length])
        for start, length in spans
    ]
    keys[pending] = np.array(digests, np.uint64).view(np.int64)
    return keys


def hash_contexts(contexts: np.ndarray) -> np.ndarray:
    """Hash context keys with SplitMix64. Adding a word's hash to the result gives the n-gram key."""
    bits = contexts.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def extend_ngrams(
    tokens: np.ndarray, ends: np.ndarray, keys: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent n-grams of ``length`` tokens into (n+1)-grams.

    Returns their end positions, keys and contexts. Contexts never cross the start of their text.
    """
    prefix_idx = np.flatnonzero(np.diff(ends) == 1)
    if length > 1:
        prefix_idx = prefix_idx[tokens[ends[prefix_idx]] != END_TOKEN]
    ends = ends[prefix_idx] + 1
    contexts = keys[prefix_idx]
    return ends, hash_contexts(contexts) + tokens[ends], contexts


def build_suffix_tree(
    root: DataFrame, levels: list[DataFrame], smoothing: float, min_divergence: float
) -> DataFrame:
    """Build next-word distributions for contexts that diverge from their parent context.

    The counts of a context's listed continuations are smoothed toward its parent, which is one
    word shorter. Other words back off to the parent and share the remaining probability mass, so
    each distribution sums to 1. A context is retained if its count times its KL divergence from
    the parent exceeds a per-continuation penalty, or if it is a suffix of a retained context.

    Args:
        root: The ``key``, count ``n`` and probability ``p`` of each unigram used in ``levels``.
        levels: One DataFrame per n-gram order, starting with bigrams, with columns ``key``,
            ``context``, ``word`` and ``n``.
        smoothing: Weight of the parent distribution, as a pseudocount.
        min_divergence: Penalty per continuation, in nats.

    Returns:
        Rows of ``key``, ``n`` and ``lift``: one per ``retained`` context and one for each of its
        continuations. Each lift is relative to the parent, so the lifts of all n-grams in a text
        sum to the log10 ratio of its probability under the longest contexts to that under the root.
    """
    null_key = "CAST(NULL AS BIGINT)"
    smoothed = [
        root.selectExpr(
            "*", "key AS word", f"{null_key} AS context", f"{null_key} AS suffix"
        )
    ]
    for level in levels:
        smoothed.append(
            stored(_with_smoothed_probabilities(level, smoothed[-1], smoothing))
        )
    parts = [root.limit(0).selectExpr("key", "n", "0D AS lift", "false AS retained")]
    required_contexts = smoothed[0].limit(0).select("context")
    for level in reversed(smoothed[1:]):
        retained = stored(_prune_contexts(level, required_contexts, min_divergence))
        required_contexts = retained.selectExpr("shorter AS context").distinct()
        continuations = salted_lookup(
            level, retained.select("context", "escape"), ["context"], "inner"
        )
        parts += [
            continuations.selectExpr("key", "n", "log10(p / parent / escape)", "false"),
            retained.selectExpr("context", "n_context", "log10(escape)", "true"),
        ]
    return union_all(*(part.toDF(*parts[0].columns) for part in parts))


def _with_smoothed_probabilities(
    level: DataFrame, parent_level: DataFrame, smoothing: float
) -> DataFrame:
    """Add each word's smoothed probability ``p`` and its ``parent`` probability given ``shorter``."""
    contexts = parent_level.selectExpr(
        "key AS context", "n AS n_context", "suffix AS shorter"
    )
    parents = parent_level.selectExpr(
        "context AS shorter", "word", "key AS suffix", "p AS parent"
    )
    level = salted_lookup(level, contexts, ["context"], "inner")
    level = salted_lookup(level, parents, ["shorter", "word"], "inner")
    smoothed_total = col("n_context") + smoothing
    return level.withColumn(
        "p", (col("n") + smoothing * col("parent")) / smoothed_total
    )


def _prune_contexts(
    level: DataFrame, required_contexts: DataFrame, min_divergence: float
) -> DataFrame:
    """Return the retained contexts with their backoff weight (``escape``) for unlisted words."""
    residual, parent_residual = (
        greatest(1 - F.sum(p), lit(1e-15)) for p in ("p", "parent")
    )
    backoff_weight = residual / parent_residual
    divergence = expr("sum(p * ln(p / parent))") + residual * log(backoff_weight)
    diverges = col("n_context") * divergence > min_divergence * count("*")
    return (
        level.groupBy("context", "shorter", "n_context")
        .agg(backoff_weight.alias("escape"), diverges.alias("diverges"))
        .join(required_contexts.withColumn("needed", lit(True)), "context", "left")
        .filter("diverges OR needed")
        .drop("diverges", "needed")
    )
