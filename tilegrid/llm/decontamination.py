"""Detect benchmark contamination in training text, including edited or paraphrased items.

1. The *seeds* of an item are its rare word n-grams, which may skip words in the item and in the
   text. Rarity is estimated from unigram frequencies in the corpus, so an item is still detected
   if it has leaked many times.
2. The corpus is scanned against a fixed-size Bloom filter. The words around each candidate seed
   become a *passage*, unless they share too few n-grams with the items to reach the minimum score.
   This is checked per item group, so that chance hits on different items do not accumulate.
   Only passages are shuffled, and they are deduplicated before alignment.
3. Passages are joined to items on their seeds, and each pair is scored by Smith-Waterman alignment.

Words are case-insensitive runs of letters and digits. There is no limit on the benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tilegrid.llm.alignment import MATCH, align
from tilegrid.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    run_offsets,
    unpack_lists,
)
from tilegrid.llm.cluster import broadcast_with_code, stored, materialize_with_cleanup
from tilegrid.llm.texts import (
    DOC_TYPE,
    chunk_batches,
    doc_key,
    apply_text_udf,
    select_keyed_texts,
    to_utf8_bytes,
    word_hashes,
)
from tilegrid.operators.joins import salted_lookup

# Fixed sizes of the three tables that are collected and broadcast. Hash collisions inflate word
# frequencies, and a saturated filter lets more passages through to the join.
WORD_SLOTS = 2**21
FILTER_SLOTS = 2**24
GROUP_FILTER_SLOTS = 2**21

_N_ITEM_GROUPS = 64
_HITS_PER_BATCH = 2**14
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_NON_WORD_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

NgramShape = tuple[int, ...]


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. A matching word scores 2; a mismatch or gap costs 1 per word.

    Attributes:
        seed_words: Seed length in words. Shorter items are never detected.
        max_seed_rate: An n-gram is rare if it is expected by chance at no more than this fraction
            of all positions. The rarer half of an item's n-grams are always seeds.
        min_similarity: Minimum score, as a fraction of the score of an exact match.
        min_words: The score must also reach that of an exact match of this many words, or of the
            whole item if it is shorter.
        sure_words: The score of an exact match of this many words is enough for any item length.
    """

    seed_words: int = 3
    max_seed_rate: float = 1e-7
    min_similarity: float = 0.4
    min_words: int = 7
    sure_words: int = 13

    def min_score(self, n_words: Column) -> Column:
        scaled_words = least(n_words * self.min_similarity, lit(self.sure_words))
        return MATCH * greatest(scaled_words, least(n_words, lit(self.min_words)))

    def seed_shapes(self) -> list[NgramShape]:
        """Return the allowed skip-gram shapes, as word offsets from the start of a seed.

        An alignment's score only increases where its gap penalty is less than the score of the
        following matches. So any alignment that scores as much as ``seed_words`` exact matches
        contains one of these shapes in both the item and the text.
        """
        n_following = self.seed_words - 1
        return [
            (0, *rest)
            for rest in combinations(range(1, n_following * (1 + MATCH)), n_following)
        ]


@dataclass(frozen=True)
class _ItemGroupFilter:
    """N-gram filter over items hashed into 64 groups, one per bit of a slot.

    Attributes:
        slots: Per slot, a bitmask of the groups with an n-gram that hashes to it.
        least_gains: Per group, the minimum gain a passage needs to match one of its items.
    """

    slots: np.ndarray
    least_gains: np.ndarray

    def promising(
        self, positions: np.ndarray, ngrams: np.ndarray, gains: np.ndarray
    ) -> np.ndarray:
        """Flag a passage's hits in groups with enough gain. Hits must be sorted by position."""
        group_masks = self.slots[(ngrams >> 16) & (len(self.slots) - 1)]
        totals = np.zeros(_N_ITEM_GROUPS)
        for start in range(0, len(positions), _HITS_PER_BATCH):
            batch = slice(start, start + _HITS_PER_BATCH)
            by_group = np.unpackbits(
                group_masks[batch].view(np.uint8), bitorder="little"
            )
            by_group = by_group.reshape(-1, _N_ITEM_GROUPS) * gains[batch, None]
            totals += np.maximum.reduceat(
                by_group, run_offsets(positions[batch])[:-1]
            ).sum(axis=0)
        return (
            group_masks
            & np.packbits(totals >= self.least_gains, bitorder="little").view("<i8")
            != 0
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Find the benchmark items contained in each document.

    Items are rows of ``item_id`` and ``text``. Null and empty texts on either side match nothing,
    duplicate rows get the same result, and an empty benchmark flags no documents.

    Returns:
        One row per input row (empty for empty input): ``doc_id``, ``contaminated`` and ``leaks``,
        sorted by descending similarity and then by id. Each leak is the best alignment with one
        ``item_id``, which may be null: its ``similarity`` from 0 to 1, its ``score``, and its word
        span from ``start`` (inclusive) to ``end`` (exclusive).
    """
    leak = struct("item_id", "similarity", "score", "start", "end")
    sorted_leaks = sort_array(
        collect_list(struct(-col("similarity"), leak.alias("leak")))
    )
    leaks_by_doc = (
        _find_best_alignments(docs, benchmark, rule)
        .groupBy("doc")
        .agg(sorted_leaks["leak"].alias("leaks"))
    )
    return (
        docs.select(doc_key().alias("doc"))
        .join(leaks_by_doc, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(leaks, array()) AS leaks",
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    contaminated = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_best_alignments(docs, benchmark, rule).select("doc").distinct(),
    )
    keyed_docs = docs.select(doc_key().alias("doc"), struct("*").alias("row"))
    return keyed_docs.join(contaminated, "doc", "anti").select("row.*")


def hash_normalized_words(texts: list[bytes]) -> list[np.ndarray]:
    """Lowercase and tokenize each text, and return its word hashes."""
    strings = pc.utf8_lower(pa.array([text.decode(errors="replace") for text in texts]))
    strings = pc.replace_substring_regex(strings, r"[^\x00-\x7f\pL\pM\pN]", " ").cast(
        pa.binary()
    )
    return [
        word_hashes(text.translate(_NON_WORD_TO_SPACE)) for text in strings.to_pylist()
    ]


def _find_best_alignments(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the best alignment per ``doc`` and ``item_id`` that reaches the minimum score."""
    texts = select_keyed_texts(docs)
    words = apply_text_udf(
        lambda texts: pack_lists(hash_normalized_words(texts)), "array<bigint>"
    )
    item_key = struct("item_id", xxhash64(to_utf8_bytes()).alias("text_key"))
    items = stored(
        benchmark.select(item_key.alias("item"), words.alias("item_words")).distinct()
    )
    ngrams = stored(_select_seeds(items, _compute_word_frequencies(texts, items), rule))
    seeds = ngrams.filter("reach > 1")
    min_score = seeds.agg(F.min(rule.min_score(col("n_words")))).first()[0] or 0
    group_filter = _build_item_group_filter(ngrams, rule)
    occurrences = _find_candidate_passages(
        texts, _build_reach_filter(ngrams), rule.seed_shapes(), min_score, group_filter
    )
    occurrences = stored(occurrences.withColumn("passage", xxhash64("words", "hits")))
    matches = _aligned(stored(occurrences.dropDuplicates(["passage"])), seeds, items)
    matches = stored(matches.filter(col("score") >= rule.min_score(col("n_words"))))
    occurrences = occurrences.select("doc", "offset", "passage")
    alignment = expr(
        f"struct(score / ({MATCH} * n_words) AS similarity, score, "
        "offset + start AS start, offset + end AS end)"
    )
    return (
        salted_lookup(occurrences, matches, ["passage"], "inner")
        .groupBy("doc", col("item.item_id"))
        .agg(F.max(alignment).alias("best"))
        .select("doc", "item_id", "best.*")
    )


def _compute_word_frequencies(texts: DataFrame, items: DataFrame) -> Broadcast:
    """Broadcast the relative corpus frequency of each hash slot used by a benchmark word."""
    slots = items.selectExpr("explode(item_words) AS word").select(
        pmod("word", WORD_SLOTS)
    )
    item_slots = broadcast_with_code(
        texts.sparkSession, slots.distinct().toArrow()[0].to_numpy()
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_SLOTS + 1, np.int64)
        for chunk in chunk_batches(batches):
            words = np.concatenate(hash_normalized_words(chunk["text"].to_pylist()))
            np.add.at(counts, words & (WORD_SLOTS - 1), 1)
        counts[WORD_SLOTS] = counts.sum()
        seen_slots = np.append(
            item_slots.value[counts[item_slots.value] > 0], WORD_SLOTS
        )
        yield pa.record_batch({"slot": seen_slots, "n": counts[seen_slots]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slot BIGINT, n BIGINT"
    )
    seen_slots, counts = map(
        np.asarray, partial_counts.groupBy("slot").sum("n").toArrow().columns
    )
    table = np.ones(WORD_SLOTS + 1, np.float32)
    table[seen_slots] = counts.clip(1)
    return broadcast_with_code(texts.sparkSession, table[:-1] / table[-1])


def _select_seeds(
    items: DataFrame, word_frequencies: Broadcast, rule: LeakRule
) -> DataFrame:
    """Return each ``seed`` per ``item`` with its ``reach``: how many words away a match can extend.

    Non-seed n-grams are included with a reach of 1. They are only used to bound the score.
    """

    def is_rare(words: np.ndarray, shape: NgramShape) -> np.ndarray:
        log_freqs = np.log(word_frequencies.value[words % WORD_SLOTS]).astype(float)
        log_rates = sum(
            log_freqs[offset : offset + len(words) - shape[-1]] for offset in shape
        )
        return log_rates <= max(np.log(rule.max_seed_rate), np.median(log_rates))

    def split_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, non_seeds = [], []
            for words in unpack_lists(batch["item_words"]):
                shapes = [
                    shape for shape in rule.seed_shapes() if shape[-1] < len(words)
                ]
                ngrams = np.concatenate(
                    [_hash_ngrams(words, shape) for shape in shapes]
                )
                rare_mask = np.concatenate([is_rare(words, shape) for shape in shapes])
                seeds.append(np.unique(ngrams[rare_mask]))
                non_seeds.append(ngrams[~rare_mask])
            batch = batch.append_column("seeds", pack_lists(seeds))
            yield batch.append_column("others", pack_lists(non_seeds))

    items = items.filter(size("item_words") >= rule.seed_words)
    schema = items.withColumns(
        dict.fromkeys(["seeds", "others"], col("item_words"))
    ).schema
    item_ngrams = items.mapInArrow(split_ngrams, schema).select(
        "item",
        size("item_words").alias("n_words"),
        size("seeds").alias("n_seeds"),
        posexplode(concat("seeds", "others")).alias("place", "seed"),
    )
    # In an alignment with a positive score, the insertion count is below the total match score.
    reach = expr(f"if(place < n_seeds, n_words * {1 + MATCH}, 1) AS reach")
    return item_ngrams.select("item", "n_words", reach, "seed")


def _build_reach_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter whose slots store the bit length of their seeds' maximum reach."""
    slots = array(
        pmod("seed", FILTER_SLOTS), pmod(shiftright("seed", 32), FILTER_SLOTS)
    )
    by_slot = seeds.select(explode(slots).alias("slot"), "reach").groupBy(
        expr("int(slot)")
    )
    slots, reach_bits = (
        by_slot.agg(expr("tinyint(len(bin(max(reach))))")).toArrow().columns
    )
    table = np.zeros(FILTER_SLOTS, np.int8)
    table[slots.to_numpy()] = reach_bits.to_numpy()
    return broadcast_with_code(seeds.sparkSession, table)


def _build_item_group_filter(ngrams: DataFrame, rule: LeakRule) -> Broadcast:
    with_group = ngrams.withColumn("team", pmod(F.hash("item"), _N_ITEM_GROUPS))
    by_slot = with_group.groupBy(
        expr(f"int(shiftright(seed, 16) & {GROUP_FILTER_SLOTS - 1})")
    )
    indices, group_masks = (
        by_slot.agg(expr("bit_or(shiftleft(1L, team))")).toArrow().columns
    )
    slots = np.zeros(GROUP_FILTER_SLOTS, "<i8")
    min_gains = np.full(_N_ITEM_GROUPS, np.inf)
    slots[indices.to_numpy()] = group_masks.to_numpy()
    for group, score in (
        with_group.groupBy("team").agg(F.min(rule.min_score(col("n_words")))).collect()
    ):
        min_gains[group] = _compute_min_gain(score, rule.seed_words - 1)
    return broadcast_with_code(ngrams.sparkSession, _ItemGroupFilter(slots, min_gains))


def _compute_min_gain(score: float, n_following: int) -> float:
    return n_following * (score - n_following * MATCH)


def _find_candidate_passages(
    texts: DataFrame,
    reach_filter: Broadcast,
    shapes: list[NgramShape],
    min_score: float,
    group_filter: Broadcast,
) -> DataFrame:
    """Return the spans of ``words`` around candidate seeds, with the seed positions in ``hits``."""
    array_fields = ", ".join(
        f"{name} ARRAY<BIGINT>" for name in ("words", "hits", "seeds")
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_args = reach_filter.value, shapes, min_score, group_filter.value
        for chunk in chunk_batches(batches):
            passages = [
                (row, *passage)
                for row, words in enumerate(
                    hash_normalized_words(chunk["text"].to_pylist())
                )
                for passage in _extract_passages(words, *filter_args)
            ]
            if passages:
                rows, offsets, *columns = zip(*passages, strict=True)
                arrays = [
                    chunk["doc"].take(list(rows)),
                    list(offsets),
                    *map(pack_lists, columns),
                ]
                yield pa.record_batch(
                    arrays, ["doc", "offset", "words", "hits", "seeds"]
                )

    return texts.mapInArrow(
        scan_partition, f"doc {DOC_TYPE}, offset BIGINT, {array_fields}"
    )


def _extract_passages(
    words: np.ndarray,
    reach_filter: np.ndarray,
    shapes: list[NgramShape],
    min_score: float,
    group_filter: _ItemGroupFilter | None = None,
) -> Iterator[tuple]:
    """Yield the passages of one text in which an alignment could reach ``min_score``.

    The *gain* of a match in an alignment is what the next ``n_following`` matches add to the score.
    It is positive only if they form an n-gram of the item. The gains count every alignment step
    ``n_following`` times, except at either end, so their sum bounds the score.
    """
    n_following = len(shapes[0]) - 1
    by_shape = [_hash_ngrams(words, shape) for shape in shapes]
    ngrams = np.concatenate(by_shape)
    reach_bits = reach_filter[ngrams & (len(reach_filter) - 1)]
    hits = np.flatnonzero(reach_bits)
    reach_bits = np.minimum(
        reach_bits[hits], reach_filter[(ngrams[hits] >> 32) & (len(reach_filter) - 1)]
    )
    if not (reach_bits > 1).any():
        return
    hits = hits[reach_bits > 0]
    reaches = 2 ** reach_bits[reach_bits > 0].astype(np.int64)
    shape_offsets = lengths_to_offsets([len(hashes) for hashes in by_shape])
    shape_ids = np.searchsorted(shape_offsets, hits, "right") - 1
    positions = hits - shape_offsets[shape_ids]
    gains = np.zeros(len(words), np.int64)
    hit_gains = n_following * (1 + MATCH) - np.array(shapes)[shape_ids, -1]
    np.maximum.at(gains, positions, hit_gains)
    min_gain = _compute_min_gain(min_score, n_following)
    if gains.sum() < min_gain:
        return
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    ngrams = ngrams[hits[order]]
    hit_gains = hit_gains[order]
    reaches = reaches[order]
    seeds = np.flatnonzero(reaches > 2)
    if (
        group_filter
        and not group_filter.promising(positions, ngrams, hit_gains)[seeds].any()
    ):
        return
    starts = np.minimum.accumulate((positions - reaches)[seeds][::-1])[::-1].clip(0)
    ends = np.maximum.accumulate((positions + reaches)[seeds])
    for run in np.split(
        np.arange(len(seeds)), np.flatnonzero(starts[1:] > ends[:-1]) + 1
    ):
        start = int(starts[run[0]])
        end = ends[run[-1]]
        run_seeds = seeds[run]
        if gains[start:end].sum() < min_gain:
            continue
        if group_filter:
            window = slice(*np.searchsorted(positions, [start, end]))
            run_seeds = run_seeds[
                group_filter.promising(
                    positions[window], ngrams[window], hit_gains[window]
                )[run_seeds - window.start]
            ]
        if len(run_seeds):
            yield start, words[start:end], positions[run_seeds] - start, ngrams[
                run_seeds
            ]


def _aligned(passages: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return the best alignment for each ``passage`` and ``item`` pair that shares a seed."""
    hits = passages.select("passage", inline(arrays_zip("hits", "seeds")))
    hits = hits.toDF("passage", "hit", "seed")
    pairs = stored(
        salted_lookup(hits, seeds, ["seed"], "inner")
        .groupBy("passage", "item")
        .agg(
            expr("greatest(min(hit - reach), 0) AS low"),
            expr("max(hit + reach) AS high"),
        )
        .join(passages.select("passage", "words"), "passage")
        .withColumn("words", expr("slice(words, int(low + 1), int(high - low))"))
    )
    pairs = salted_lookup(pairs, items, ["item"], "inner")
    result_columns = dict.fromkeys(
        ["n_words", "score", "start", "end"], lit(None).cast("bigint")
    )
    schema = pairs.select("passage", "item").withColumns(result_columns).schema
    return pairs.mapInArrow(_align_pairs, schema)


def _align_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score, start, end = align(
            unpack_lists(batch["words"]), unpack_lists(batch["item_words"])
        ).T
        yield pa.record_batch(
            {
                "passage": batch["passage"],
                "item": batch["item"],
                "n_words": batch["item_words"].value_lengths().cast(pa.int64()),
                "score": score,
                "start": batch["low"].to_numpy() + start,
                "end": batch["low"].to_numpy() + end,
            }
        )


def _hash_ngrams(words: np.ndarray, shape: NgramShape) -> np.ndarray:
    hashes = words[: max(0, len(words) - shape[-1])]
    for offset in shape[1:]:
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + len(hashes)]
    return hashes
