"""Pipeline that turns raw documents into token files for language model training.

Every stage is a function of ``(spark, docs, sf_dir)``, where the directory ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return unmodified ``docs`` rows.
Edge cases are handled as documented by each stage's operator, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilegrid.llm import queries
from tilegrid.llm.cluster import stored
from tilegrid.llm.decontamination import drop_leaks
from tilegrid.llm.simhash import drop_near_duplicates
from tilegrid.llm.toxicity import fit_toxicity_classifier
from tilegrid.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``.

    If no training document is labelled toxic, ``docs`` is returned unchanged.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    labels = queries.read_labels(spark, sf_dir, "toxic")
    if labels.filter("label = 1").join(training_docs, "doc_id", "semi").isEmpty():
        return docs
    return docs.filter(
        fit_toxicity_classifier(training_docs, labels).score() < queries.SCORE_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match each language's target token share."""
    return queries.language_mixture(docs).resample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and return each row's offset, length and checksum."""
    return queries.export_tokens(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_languages),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each result as Parquet.

    Args:
        output: Output directory for the token files. If omitted, the files are temporary and
            last until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, export_stage) = STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return stored(export_stage(spark, docs, sf_dir, output))
