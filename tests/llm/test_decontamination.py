import random
import re
from pathlib import Path
from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows
from tilegrid.llm import decontamination, queries
from tilegrid.llm.alignment import align
from tilegrid.llm.decontamination import drop_leaks, find_leaks

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=20)


def smith_waterman(passage, item):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id BIGINT, text STRING")
    )


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_alignment_matches_reference_smith_waterman(pairs):
    passages, items = (
        [np.array(words) for words in sequences]
        for sequences in zip(*pairs, strict=True)
    )
    for (passage, item), (score, start, end) in zip(
        pairs, align(passages, items), strict=True
    ):
        assert (
            score
            == smith_waterman(passage, item)
            == smith_waterman(passage[start:end], item)
        )


def test_finds_edited_and_frequent_copies_despite_filter_collisions(spark, at_scale):
    rng = random.Random(0)
    items = [generate_text(rng, 40).replace(".", "").split() for _ in range(6)]
    copies = [
        [f"“{word.upper()}”," for word in items[0]],
        [word if i % 4 else "changed" for i, word in enumerate(items[1])],
        [
            word if i % 5 else f"{word} added"
            for i, word in enumerate(items[2])
            if i % 7
        ],
        items[3][20:] + items[3][:20],
        items[4][10:24],
        *[items[5]] * 100,
        *[item[3:8] for item in items],
        *[rng.sample(item, 40) for item in items],
    ]
    texts = [
        f"{generate_text(rng, 300)} {' '.join(copy)} {generate_text(rng, 300)}"
        for copy in copies
    ]
    benchmark = create_benchmark_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    with patch.multiple(decontamination, FILTER_SLOTS=2**11):
        actual = collect_sorted_rows(
            find_leaks(create_docs_df(spark, enumerate(texts)), benchmark)
        )
    item_ids = [[leak.item_id for leak in leaks] for *_, leaks in actual]
    assert item_ids == [[0], [1], [2], [3], [4], *[[5]] * 100, *[[]] * 12]
    assert actual[0] == (0, True, [(0, 1.0, 80, 300, 340)])
    for (doc_id, _, [leak]), item in zip(actual, items, strict=False):
        assert leak.score == smith_waterman(
            re.findall(r"\w+", texts[doc_id].lower()), item
        )


def test_finds_copies_with_no_shared_trigram(spark):
    item = [f"word{i}" for i in range(60)]
    copies = [
        [word if i % 3 else "changed" for i, word in enumerate(item)],
        [word if i % 2 else "changed" for i, word in enumerate(item)],
        [word if i % 2 else f"{word} added" for i, word in enumerate(item)],
        [word if i % 2 else f"{word} three more added" for i, word in enumerate(item)],
        [f"{word} added" for word in item],
        [word for i, word in enumerate(item) if i % 3],
    ]
    texts = [
        f"{generate_text(random.Random(0), 300)} {' '.join(copy)}" for copy in copies
    ]
    benchmark = create_benchmark_df(spark, [(0, " ".join(item))])
    result_df = find_leaks(create_docs_df(spark, enumerate(texts)), benchmark)
    expected = [
        (i, [smith_waterman(text.split(), item)]) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "leaks.score") == expected


def test_prefilter_keeps_alignments_that_meet_seed_threshold():
    rng = np.random.default_rng(0)
    shapes = decontamination.LeakRule().seed_shapes()
    for _ in range(400):
        vocabulary = rng.integers(2**62, size=rng.integers(4, 20))
        item, text = rng.choice(vocabulary, 12), rng.choice(vocabulary, 25)
        ngram_hashes = np.concatenate(
            [decontamination._hash_ngrams(item, shape) for shape in shapes]
        )
        seed_filter = np.zeros(2**18, np.int8)
        seed_filter[np.append(ngram_hashes, ngram_hashes >> 32) % len(seed_filter)] = 6
        if (score := smith_waterman(text, item)) >= 6:
            assert list(
                decontamination._extract_passages(text, seed_filter, shapes, score)
            )


def test_phrases_from_different_items_do_not_form_an_alignment_candidate(spark):
    items = [[f"item{i}word{j}" for j in range(40)] for i in range(30)]
    mixed_phrases = " ".join(word for item in items for word in item[:3])
    docs = create_docs_df(spark, [(0, mixed_phrases), (1, " ".join(items[7]))])
    benchmark = create_benchmark_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    rule = decontamination.LeakRule(max_seed_rate=1.0)
    with patch.object(
        decontamination, "_aligned", wraps=decontamination._aligned
    ) as align_spy:
        actual = collect_sorted_rows(
            find_leaks(docs, benchmark, rule), "doc_id", "leaks.item_id"
        )
    assert actual == [(0, []), (1, [7])]
    assert align_spy.call_args.args[0].count() == 1


def test_drop_leaks_keeps_only_leak_list_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    item = generate_text(random.Random(0), 30)
    docs = create_docs_df(spark, [(1, item), (2, "clean")])
    assert collect_sorted_rows(
        drop_leaks(docs, create_benchmark_df(spark, [(1, item)])), "doc_id"
    ) == [(2,)]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_handles_edge_case_rows(spark):
    duplicate_text = "A row that is there twice over."
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, "text without an id"),
    ]
    docs = create_docs_df(
        spark,
        [
            (1, f"{generate_text(random.Random(1), 400_000)} {duplicate_text}"),
            *EDGE_CASE_DOCS,
        ],
    )
    result_df = find_leaks(docs, create_benchmark_df(spark, items))
    assert result_df.count() == docs.count()
    leaks = collect_sorted_rows(
        result_df.filter("contaminated"), "doc_id", "leaks.item_id"
    )
    assert leaks == [(1, [4]), (905, [4]), (905, [4]), (None, [None])]
    clean_df = drop_leaks(docs, create_benchmark_df(spark, items))
    assert clean_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        900,
        901,
        902,
        903,
        904,
        905,
    ]


def test_handles_empty_input(spark):
    assert find_leaks(
        create_docs_df(spark, []), create_benchmark_df(spark, [(1, "a b c")])
    ).isEmpty()
    assert (
        drop_leaks(
            create_docs_df(spark, EDGE_CASE_DOCS), create_benchmark_df(spark, [])
        ).count()
        == 9
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for _, text in read_table_rows(sample, "benchmark")]
    docs = sorted(
        (row[0], normalize(row[1])) for row in read_table_rows(sample, "documents")
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )
