import os
import random
import struct
import zlib
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text
from tests.support import collect_sorted_rows, read_table_rows
from tilegrid.llm import queries, token_files
from tilegrid.llm.token_files import (
    MANIFEST,
    Sequences,
    read_token_files,
    write_token_files,
)
from tilegrid.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\u0085\u00a0\u030c'sJΣİ7.,e",
    "<|endoftext|>",
    "the",
    "'re",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json, 2), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_token_ids(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
    )
)
def test_encoder_matches_reference_tokenizer(encoders, parts):
    (encoder, tokenizer), text = encoders, "".join(parts)
    ids, _ = encoder.encode([text.encode()])
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("token", ["New York", "NASA"])
def test_encodes_multiword_and_case_sensitive_added_tokens(vocabulary, token):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.add_special_tokens([token])
    ids, _ = Encoder(tokenizer.to_str(), 2).encode([f"to {token}.".encode()])
    assert tokenizer.token_to_id(token) in ids


def test_sequences_support_zero_copy_random_access_across_shards(
    spark, vocabulary, output
):
    rng = random.Random(0)
    rows = [(i * 7, generate_text(rng, rng.choice([0, 3, 40, 400]))) for i in range(50)]
    with patch.multiple(token_files, IDS_PER_BATCH=100):
        docs = create_docs_df(spark, rows[::-1])
        store = write_token_files(
            docs, vocabulary, 2, output, sequence_length=16, shard_bytes=8000
        )
    expected = reference_token_ids(vocabulary, [text for _, text in rows])
    paths = [
        f"{output}/{path}"
        for (path,) in collect_sorted_rows(store.read(MANIFEST), "path")
    ]
    sequences = Sequences(paths)
    allocated = pa.total_allocated_bytes()
    views = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
    assert len(paths) > 3 and pa.total_allocated_bytes() <= allocated
    assert {
        len(view[name]) for view in views for name in ("input_ids", "attention_mask")
    } == {16}
    unpadded = [view["input_ids"].filter(view["attention_mask"]) for view in views]
    assert pa.concat_arrays(unpadded).to_pylist() == [
        i for ids in expected for i in ids
    ]
    actual = collect_sorted_rows(read_token_files(store), "start", "doc_id", "ids")
    assert actual == [
        (sum(map(len, expected[:i])), rows[i][0], packed(ids))
        for i, ids in enumerate(expected)
    ]


def test_edge_case_rows(spark, vocabulary):
    rows = [(1, "long text " * 250_000), *EDGE_CASE_DOCS]
    store = write_token_files(create_docs_df(spark, rows), vocabulary, 2)
    actual = collect_sorted_rows(read_token_files(store), "start", "doc_id", "ids")
    assert [doc_id for _, doc_id, _ in actual] == [
        None,
        1,
        900,
        901,
        902,
        903,
        904,
        905,
        905,
        905,
    ]
    expected = reference_token_ids(vocabulary, [text for _, text in rows])
    assert sorted(ids for *_, ids in actual) == sorted(map(packed, expected))


def test_heavily_duplicated_rows_are_distributed_across_shards(spark, vocabulary):
    rows = [
        *[(None, None)] * 250,
        (1, "first"),
        *[(2, "the same row")] * 50,
        *[(3, "a " * 80)] * 2,
    ]
    store = write_token_files(
        create_docs_df(spark, rows), vocabulary, 2, shard_bytes=100
    )
    assert max(collect_sorted_rows(store.read(MANIFEST), "n_docs")) == (100,)
    expected = reference_token_ids(vocabulary, [text for _, text in rows])
    assert collect_sorted_rows(read_token_files(store), "start", "doc_id", "ids") == [
        (sum(map(len, expected[:i])), rows[i][0], packed(ids))
        for i, ids in enumerate(expected)
    ]


def test_empty_input(spark, vocabulary):
    assert read_token_files(
        write_token_files(create_docs_df(spark, []), vocabulary, 2)
    ).isEmpty()


def test_query_matches_reference_tokenizer(spark, sample, vocabulary):
    doc_ids, texts = zip(
        *sorted(row[:2] for row in read_table_rows(sample, "documents")), strict=True
    )
    expected, start = [], 0
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(vocabulary, texts), strict=True
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert collect_sorted_rows(queries.token_sequences(spark, sample)) == expected
