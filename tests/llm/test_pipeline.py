import random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_DOCS, generate_text
from tests.support import collect_sorted_rows
from tilegrid.llm.cluster import stored
from tilegrid.llm.token_files import read_token_files
from tilegrid.sources.store import Store

# Four synthetic languages and a made-up insult.
LANGUAGES = {
    "en": "th ing er ly ou st wh ed".split(),
    "de": "sch ung ei ach ver tz pf ie".split(),
    "fr": "eau que oi ment ai ré ç eux".split(),
    "es": "ción ll ado os ñ rr ja ez".split(),
}
INSULT = "snurglewit"


def write_inputs(folder, docs, labels, items):
    int_type, string_type = pa.int64(), pa.string()
    doc_columns = {"doc_id": int_type} | dict.fromkeys(
        ["text", "lang", *CONFLICTING_COLUMN_NAMES], string_type
    )
    for name, rows, columns in [
        ("documents", docs, doc_columns),
        ("labels", labels, {"doc_id": int_type, "toxic": pa.int32()}),
        ("benchmark", items, {"item_id": int_type, "text": string_type}),
    ]:
        records = [dict(zip(columns, row, strict=False)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, output):
    rng = random.Random(0)
    languages = rng.choices(list(LANGUAGES), [7, 1, 1, 1], k=300)
    texts = [generate_text(rng, 80, LANGUAGES[language]) for language in languages]
    toxic_ids = set(range(40))
    duplicate_ids = {100, 101}
    leak_ids = {110, 111}
    item = generate_text(rng, 30)
    for i in toxic_ids | leak_ids:
        texts[
            i
        ] += f" {INSULT if i in toxic_ids else item} {generate_text(rng, 9, LANGUAGES[languages[i]])}"
    texts[100], texts[101] = texts[50], texts[51].replace(" ", "\n")
    docs = [*zip(range(300), texts, languages, strict=True), *EDGE_CASE_DOCS]
    labels = [(i, int(i in toxic_ids)) for i in range(0, 300, 2)]
    stage_outputs = []

    def stored_spy(df):
        stage_outputs.append(stored(df))
        return stage_outputs[-1]

    with patch.object(corpus_pipeline, "stored", stored_spy):
        corpus_pipeline.run(
            spark, write_inputs(tmp_path, docs, labels, [(1, item)]), output
        )
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in stage_outputs
    ]
    assert {row[0] for row in docs} - set(ids_by_stage[0]) == toxic_ids and len(
        ids_by_stage[0]
    ) == len(docs) - 40
    assert (
        set(ids_by_stage[0]) - set(ids_by_stage[1]) == duplicate_ids | {901, 902}
        and ids_by_stage[1].count(905) == 2
    )
    assert set(ids_by_stage[1]) - set(ids_by_stage[2]) == leak_ids
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2])
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert stage_outputs[3].filter("lang = 'en'").count() / len(
        ids_by_stage[3]
    ) == pytest.approx(0.4, abs=0.08)
    assert all(
        df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES]
        for df in stage_outputs[:-1]
    )
    assert read_token_files(Store(spark, output)).count() == len(ids_by_stage[4])


def test_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_inputs(tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
