import math
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df
from tests.support import nulls_last, collect_sorted_rows, read_table_rows
from tilegrid.llm import key_filter, language_model, queries, texts
from tilegrid.llm.language_model import fit_language_model
from tilegrid.llm.suffix_tree import build_token_stream


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, training):
    counts = Counter(token for text in training for token in reference_tokenize(text))
    mass = counts.total() + 0.1 * (len(counts) + 1)
    known = [
        (doc_id, [counts[token] for token in reference_tokenize(text)])
        for doc_id, text in rows
    ]
    scored = [
        (
            doc_id,
            len(own),
            np.count_nonzero(own),
            sum(math.log10((c + 0.1) / mass) for c in own),
        )
        for doc_id, own in known
    ]
    return [pytest.approx(row) for row in sorted(scored, key=nulls_last)]


def reference_suffix_tree(training, max_context, min_count, smoothing, min_divergence):
    """The retained contexts and the next-word distributions, from dictionaries and recursion."""
    grams = Counter()
    for tokens in ([None, *reference_tokenize(text)] for text in training):
        for end in range(2, len(tokens) + 1):
            grams.update(
                tuple(tokens[i:end]) for i in range(max(0, end - max_context - 1), end)
            )
    words = [gram[0] for gram in grams if len(gram) == 1] + ["unknown"]

    def listed(context):
        return [word for word in words if grams[(*context, word)] >= min_count]

    @cache
    def distribution(context):
        if not context:
            mass = sum(grams[(word,)] + 0.1 for word in words)
            return {word: (grams[(word,)] + 0.1) / mass for word in words}
        parent, mass = distribution(context[1:]), grams[context] + smoothing
        own = {
            w: (grams[(*context, w)] + smoothing * parent[w]) / mass
            for w in listed(context)
        }
        escape = (1 - sum(own.values())) / (1 - sum(parent[word] for word in own))
        return {word: own.get(word, escape * parent[word]) for word in words}

    def diverges(context):
        own = distribution(context)
        parent = distribution(context[1:])
        divergence = sum(
            own[word] * math.log(own[word] / parent[word]) for word in words
        )
        return grams[context] * divergence > min_divergence * len(listed(context))

    passing = [gram for gram in grams if listed(gram) and diverges(gram)]
    return {
        context[i:] for context in passing for i in range(len(context) + 1)
    }, distribution


def generate_markov_texts(rng, n_texts):
    """Random letters, except that "a b" is always followed by "c"."""
    for _ in range(n_texts):
        words = []
        for _ in range(rng.randrange(60)):
            words.append("c" if words[-2:] == ["a", "b"] else rng.choice("aabbcde"))
        yield " ".join([*words, f"rare{rng.randrange(200)}"])


@pytest.mark.parametrize(
    ("n_broadcast", "n_slots"), [(2**21, 2**22), (20, 2), (0, 2**22)]
)
def test_scores_match_a_plain_tree_that_keeps_only_telling_contexts(
    spark, at_scale, monkeypatch, n_broadcast, n_slots
):
    monkeypatch.setattr(language_model, "BROADCAST_KEYS", n_broadcast)
    monkeypatch.setattr(key_filter, "MAX_SLOTS", n_slots)
    rng = random.Random(0)
    training = list(generate_markov_texts(rng, 150))
    scored = list(generate_markov_texts(rng, 20))
    settings = {
        "max_context": 3,
        "min_count": 4,
        "smoothing": 5.0,
        "min_divergence": 4.0,
    }
    with patch.multiple(texts, CHUNK_BYTES=200), patch.multiple(
        language_model, KEYS_PER_TALLY=300
    ):
        model = fit_language_model(
            create_docs_df(spark, enumerate(training)), **settings
        )
        found = collect_sorted_rows(
            model.score(create_docs_df(spark, enumerate(scored))), "doc_id", "score"
        )
    contexts, distribution = reference_suffix_tree(training, **settings)
    assert (b"a", b"b") in contexts and (b"d", b"e") not in contexts
    assert model.tree.filter("retained").count() == len(contexts) - 1
    for text, (_, score) in zip(scored, found, strict=True):
        history, expected = (None,), 0
        for token in reference_tokenize(text):
            state = next(
                history[i:] for i in range(len(history) + 1) if history[i:] in contexts
            )
            assert sum(distribution(state).values()) == pytest.approx(1)
            expected += math.log10(
                distribution(state).get(token, distribution(state)["unknown"])
            )
            history += (token,)
        assert score == pytest.approx(expected)


def test_a_rare_phrase_keeps_its_states_however_large_the_corpus(spark):
    filler = spark.range(100).selectExpr("repeat('x ', 100000) AS text")
    model = fit_language_model(filler.union(spark.range(8).selectExpr("'open sesame'")))
    scores = model.score(
        create_docs_df(spark, [(0, "new open sesame"), (1, "new new new")])
    )
    phrase, unknown = (row.score - row.base_score for row in sorted(scores.collect()))
    roots = [(count + 0.1) / model.mass for count in (8, 108)]
    assert model.n_tokens > 10_000_000
    assert phrase - unknown == pytest.approx(
        sum(math.log10((8 / p + 50) / 58) for p in roots)
    )


def test_a_model_is_fetched_in_small_slices_without_changing_a_score(
    spark, monkeypatch
):
    docs = create_docs_df(
        spark, [(i, " ".join(f"w{i + j}" for j in range(20))) for i in range(100)]
    )
    model = fit_language_model(docs, max_context=1)
    expected = collect_sorted_rows(model.score(docs))
    sizes = []
    fetch = type(docs).toArrow

    def measured(frame):
        table = fetch(frame)
        sizes.append(table.num_rows)
        return table

    monkeypatch.setattr("tilegrid.llm.cluster.ROWS_PER_FETCH", 64)
    monkeypatch.setattr(type(docs), "toArrow", measured)
    assert collect_sorted_rows(model.score(docs)) == expected
    assert max(sizes) < 100 < sum(sizes)


def test_texts_share_their_lookups_of_rare_sequences(spark, monkeypatch):
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "'a b c d e f g h' AS text"
    )
    model = fit_language_model(docs, max_context=1)
    expected = collect_sorted_rows(model.score(docs))
    sizes = []
    store = language_model.stored

    def measured(frame):
        table = store(frame)
        if "ask" in table.columns:
            sizes.append(table.selectExpr("explode(ask.keys)").count())
        return table

    monkeypatch.setattr(language_model, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(language_model, "stored", measured)
    assert collect_sorted_rows(model.score(docs)) == [
        pytest.approx(row) for row in expected
    ]
    assert sizes == [9 + 9]


def test_only_the_vocabulary_the_tree_and_the_scores_stay_on_disk(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_KEYS", 0)
    scratch = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(scratch.rglob("_SUCCESS"))
    docs = create_docs_df(spark, enumerate(["a b c"] * 10))
    assert fit_language_model(docs, max_context=1).score(docs).count() == 10
    assert len(set(scratch.rglob("_SUCCESS")) - before) == 3


def test_words_of_any_length_share_a_key_only_if_they_are_equal():
    # Odd words, made up for this test.
    words = [
        "x" * n + last
        for n in [*range(70), 255, 300]
        for last in ("a", "A", "é", "É", "\0")
    ]
    docs = [
        "",
        " ".join(words),
        " \t",
        "\x0b\r\n".join(reversed(words)),
        "\x1c\x08 \x0e",
        "",
    ]
    keys, offsets = build_token_stream([text.encode() for text in docs])
    tokens = [None, *(token for text in docs for token in reference_tokenize(text))]
    assert (
        len(set(zip(keys, tokens, strict=True))) == len(set(keys)) == len(set(tokens))
    )
    assert list(np.diff(offsets)) == [len(reference_tokenize(text)) for text in docs]


def test_odd_rows(spark):
    rows = [(1, "very long text " * 200_000), *EDGE_CASE_DOCS]
    scores = fit_language_model(create_docs_df(spark, rows[:-1])).score(
        create_docs_df(spark, rows)
    )
    found = collect_sorted_rows(scores)
    assert [row[:-1] for row in found] == reference_unigram_scores(
        rows, [text for _, text in rows[:-1]]
    )
    assert all(-math.inf < row[-1] < 0 for row in found)


def test_no_rows(spark):
    model = fit_language_model(create_docs_df(spark, []))
    assert model.score(create_docs_df(spark, [])).isEmpty()
    assert collect_sorted_rows(model.score(create_docs_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_the_query_beats_its_unigram_base_on_held_out_documents(spark, sample):
    rows = [row[:2] for row in read_table_rows(sample, "documents")]
    training = [text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10]
    found = queries.language_model_scores(spark, sample).orderBy("doc_id").collect()
    figures = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in found]
    assert figures == reference_unigram_scores(rows, training)
    assert {row.train_tokens for row in found} == {
        sum(len(reference_tokenize(text)) for text in training)
    }
    held_out = [row for row in found if row.held_out]
    assert len(held_out) == len(rows) - len(training)
    assert sum(row.score - row.base_score for row in held_out) > 0
