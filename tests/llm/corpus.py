"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ko mi ra tu sen lo ga pe di nu va ché zo ri ma".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc row key _key shard score fingerprint component start n_tokens n_bytes label weight rate
    n_copies digest anchor item_id words cell width distance rank payload original
""".split()

EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (904, "Ünï \x00 \U0001f600 çode\u00a0WORDS"),
    (None, "a text without an id, long enough to hold several words"),
    (905, "a row that is there twice over"),
    (905, "a row that is there twice over"),
    (905, "another text under the same id"),
]


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random words."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id BIGINT, label INT")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in missing_columns})
