from pathlib import Path
from urllib.parse import urlparse

from tests.support import collect_sorted_rows
from tilegrid.sources.scratch import materialize, materialize_and_clean_up


def test_cleanup_removes_intermediate_tables_and_keeps_result(spark):
    source_df = materialize(spark.range(3))
    intermediate_files = []

    def build_result():
        intermediate_df = materialize(source_df.selectExpr("id + 1 AS id"))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        assert intermediate_files and all(file.exists() for file in intermediate_files)
        return intermediate_df.selectExpr("2 * id AS id")

    assert collect_sorted_rows(materialize_and_clean_up(spark, build_result)) == [
        (2,),
        (4,),
        (6,),
    ]
    assert not any(file.exists() for file in intermediate_files)
    assert source_df.count() == 3
