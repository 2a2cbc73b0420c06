import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text
from tests.support import (
    nulls_last,
    collect_sorted_rows,
    session_settings,
    read_table_rows,
)
from tilegrid.llm import anchors, queries, substrings, texts
from tilegrid.llm.substrings import remove_repeats
from tilegrid.llm.suffix_arrays import longest_previous_factors, suffix_array


def brute_force_remove_repeats(rows, length, keep_first):
    """``doc_id``, spans and kept bytes of rows that are in id order."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [[t[i : i + length] for i in range(len(t) - length + 1)] for _, t in docs]
    counts = Counter(w for own in windows for w in own)
    seen = set()
    results = []
    for (doc_id, text), own in zip(docs, windows, strict=True):
        removed = np.zeros(len(text), bool)
        for start, window in enumerate(own):
            if window in seen if keep_first else counts[window] > 1:
                removed[start : start + length] = True
            seen.add(window)
        runs = [
            [*run]
            for gone, run in groupby(range(len(text)), removed.__getitem__)
            if gone
        ]
        kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs], kept))
    return sorted(results, key=nulls_last)


def results(spark, rows, length, keep_first):
    found = remove_repeats(create_docs_df(spark, rows), length, keep_first)
    return collect_sorted_rows(found, "doc_id", "spans", "kept")


def generate_corpus_with_repeats():
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    base = generate_text(rng, 120)
    shared = [
        generate_text(rng, 8) + passage[rng.randrange(20) :] + generate_text(rng, 8)
        for _ in range(30)
    ]
    edited = [base[:cut] + "#" + base[cut:] for cut in rng.sample(range(len(base)), 10)]
    periodic = ["a" * 39, "b" * 40, "c" * 41, "xy" * 300, "é" * 100, passage + passage]
    return list(
        enumerate(
            [*shared, base, base, *edited, *periodic, generate_text(rng, 200), None, ""]
        )
    )


@given(st.text("ab\0", min_size=4, max_size=40), st.integers(1, 4))
def test_previous_factors_are_the_longest_earlier_matches(text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, lcp = suffix_array(np.frombuffer(text.encode(), np.uint8), starts, depth)
    lengths, sources = longest_previous_factors(order, lcp)
    suffixes = [text[start : start + depth] for start in starts]
    assert [suffixes[index] for index in order] == sorted(suffixes)
    for start, suffix in enumerate(suffixes):
        shared = [len(commonprefix([suffix, other])) for other in suffixes[:start]]
        assert lengths[start] == max(shared, default=0)
        assert (
            shared[sources[start]] == lengths[start]
            if lengths[start]
            else sources[start] == -1
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_crowded_anchors_and_small_batches_give_the_brute_force_result(
    spark, keep_first
):
    rows = generate_corpus_with_repeats()
    with (
        patch.multiple(
            substrings, MAX_PIECES_PER_ANCHOR=2, WINDOWS_PER_SHARD=9, PARTS_PER_SPLIT=4
        ),
        patch.multiple(anchors, WINDOWS_PER_PASS=100),
        patch.multiple(texts, CHUNK_BYTES=1000),
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}),
    ):
        assert results(spark, rows, 40, keep_first) == brute_force_remove_repeats(
            rows, 40, keep_first
        )


@pytest.mark.parametrize("length", [1, 7])
def test_odd_rows(spark, length):
    assert results(spark, EDGE_CASE_DOCS, length, False) == brute_force_remove_repeats(
        EDGE_CASE_DOCS, length, False
    )


def test_a_very_long_text_keeps_its_first_copy_and_twins_tie_for_first(spark):
    half = random.Random(2).randbytes(1_200_000).hex()
    rows = [(1, half + half), (2, "z" * 400), (2, "z" * 400)]
    assert results(spark, rows, 400, True) == [
        (1, [(len(half), 2 * len(half))], half.encode()),
        *[(2, [], b"z" * 400)] * 2,
    ]


def test_a_character_cut_in_two_is_replaced_in_the_text(spark):
    found = remove_repeats(create_docs_df(spark, [(1, "abcdé"), (2, "abcdè!")]), 5)
    assert collect_sorted_rows(found, "doc_id", "text") == [
        (1, "abcdé"),
        (2, "\ufffd!"),
    ]


def test_no_rows(spark):
    assert results(spark, [], 400, True) == []


def test_the_query_matches_brute_force(spark, sample):
    rows = sorted(row[:2] for row in read_table_rows(sample, "documents"))
    sizes = [len(text.encode()) for _, text in rows]
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for size, (doc_id, spans, kept) in zip(
            sizes, brute_force_remove_repeats(rows, 400, False), strict=True
        )
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(queries.repeated_passages(spark, sample)) == expected


def test_the_query_cuts_a_repeat_from_400_bytes_on_however_many_words_it_has(
    spark, tmp_path
):
    many_words = " ".join(map(str, range(100, 200)))
    one_word = "é" * 200
    assert (len(many_words.encode()), len(one_word.encode())) == (399, 400)
    docs = [f"({many_words})", f"[{many_words}]", f"({one_word})", f"[{one_word}]"]
    create_docs_df(spark, enumerate(docs)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = [
        hashlib.sha256(kept.encode()).hexdigest() for kept in [*docs[:2], "()", "[]"]
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, str(tmp_path))) == [
        (0, 401, 0, 0, digests[0]),
        (1, 401, 0, 0, digests[1]),
        (2, 402, 400, 1, digests[2]),
        (3, 402, 400, 1, digests[3]),
    ]
