"""Queries that run each operator on a full input table with production settings.

Every query takes ``(spark, folder)``, where ``folder`` contains ``<table>.parquet``.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, size

from tilegrid.llm.decontamination import find_leaks
from tilegrid.llm.domains import fit_domain_classifier
from tilegrid.llm.language_model import fit_language_model
from tilegrid.llm.mixing import Mixture, fit_mixture
from tilegrid.llm.neighbours import nearest_neighbours
from tilegrid.llm.quality import fit_quality_classifier
from tilegrid.llm.simhash import near_duplicate_groups
from tilegrid.llm.substrings import remove_repeats
from tilegrid.llm.token_files import read_token_files, write_token_files
from tilegrid.llm.toxicity import fit_toxicity_classifier
from tilegrid.llm.warc import read_warc, write_warc
from tilegrid.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SCORE_THRESHOLD = 0.3
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats from removing all occurrences of duplicate 400-byte substrings."""
    docs = read_table(spark, folder, "documents")
    return remove_repeats(docs, min_length=400, keep_first=False).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return the record metadata."""
    archive = write_warc(read_table(spark, folder, "pages"), output, file_bytes=2**23)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_warc(archive).select(columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's posteriors, rate and copy count under :func:`language_mixture`."""
    docs = read_table(spark, folder, "documents")
    return language_mixture(docs).plan(docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and closest match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).similarity, 0) AS similarity",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, 10)
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_sequences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read them back and return per-document metadata."""
    return export_tokens(read_table(spark, folder, "documents"), output)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, training on 75% of the labels."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 4)
    classifier = fit_toxicity_classifier(
        docs, read_labels(spark, folder, "toxic").filter(~is_held_out)
    )
    return _predict_held_out(docs, is_held_out, classifier.score())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, 5)
    labels = read_labels(spark, folder, "quality").filter(~is_held_out)
    return _predict_held_out(
        docs, is_held_out, fit_quality_classifier(docs, labels).score()
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
    return neighbours.withColumnRenamed("distance", "score")


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased as ``label``, from the labels table."""
    return read_table(spark, folder, "labels").select(
        "doc_id", col(column).alias("label")
    )


def language_mixture(docs: DataFrame) -> Mixture:
    """Fit sampling rates that rebalance a corpus to ``LANGUAGE_WEIGHTS`` and preserve its size.

    The ``lang`` column is only used to train the classifier. Multilingual texts count toward each
    of their languages. A missing language is logged as a warning and its weight is redistributed,
    because oversampling the few texts that resemble it could not meet its target.
    """
    labels = docs.select("doc_id", col("lang").alias("domain"))
    target_labels = labels.select("domain").filter(
        col("domain").isin(*LANGUAGE_WEIGHTS)
    )
    present = {row.domain for row in target_labels.distinct().collect()}
    if missing := sorted(LANGUAGE_WEIGHTS.keys() - present):
        logging.getLogger(__name__).warning("no document has the languages %s", missing)
    weights = {
        lang: weight for lang, weight in LANGUAGE_WEIGHTS.items() if lang in present
    }
    weights = weights or LANGUAGE_WEIGHTS
    return fit_mixture(
        docs, fit_domain_classifier(docs, labels, list(weights)), weights
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum.

    Args:
        tokenizer_dir: Directory containing the tokenizer file. Defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = read_token_files(
        write_token_files(docs, tokenizer_path, END_ID, output)
    )
    return sequences.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def _predict_held_out(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))
