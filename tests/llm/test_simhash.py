import random
import re
from unittest.mock import patch

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text
from tests.support import nulls_last, collect_sorted_rows, read_table_rows
from tilegrid.llm import queries, simhash, texts


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        2**b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def group_fingerprints(hashes, radius):
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(hashes, edges)


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_fingerprints({value for _, value in fingerprints}, 3)
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    labeled = [
        (
            doc_id,
            fp,
            min((i for i, value in with_ids if value in groups[fp]), default=None),
        )
        for doc_id, fp in fingerprints
    ]
    return sorted(labeled, key=nulls_last)


@given(st.text("abAÉé \t\n\x0b\x1c\u00a0", max_size=60))
def test_fingerprint_is_independent_of_chunk_boundaries(text):
    with patch.multiple(texts, CHUNK_BYTES=3):
        assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3])
def test_small_tiles_and_buckets_preserve_connected_components(spark, at_scale, radius):
    rng = random.Random(radius)
    hashes = [0, 1, 2**63, 2**64 - 1]
    for _ in range(40):
        hashes.append(rng.getrandbits(64))
        for _ in range(8):
            hashes.append(
                hashes[-1] ^ sum(2**b for b in rng.sample(range(64), rng.randint(1, 4)))
            )
    signed = {value - 2**64 * (value >= 2**63) for value in hashes}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint BIGINT")
    with patch.multiple(simhash, FINGERPRINTS_PER_BUCKET=100, FINGERPRINTS_PER_TILE=4):
        edges = collect_sorted_rows(simhash.find_near_duplicate_edges(df, radius))
    assert reference_connected_components(signed, edges) == group_fingerprints(
        signed, radius
    )


def test_edge_case_rows(spark):
    actual = collect_sorted_rows(
        simhash.near_duplicate_groups(create_docs_df(spark, EDGE_CASE_DOCS))
    )
    unsigned = [(doc_id, value % 2**64, group) for doc_id, value, group in actual]
    assert sorted(unsigned, key=nulls_last) == reference_duplicate_groups(
        EDGE_CASE_DOCS
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = generate_text(random.Random(0), 400_000)
    docs = create_docs_df(
        spark,
        [
            (3, long_text),
            (2, long_text + " more"),
            (None, long_text.lower()),
            *EDGE_CASE_DOCS,
        ],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        2,
        900,
        903,
        904,
        905,
        905,
        None,
    ]


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(create_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample):
    expected = reference_duplicate_groups(
        [row[:2] for row in read_table_rows(sample, "documents")]
    )
    assert any(doc_id != group for doc_id, _, group in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample)) == expected_hex
