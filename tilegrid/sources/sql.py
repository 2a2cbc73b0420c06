"""User-supplied SQL queries as chart data sources."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession


def run_source(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a query, binding its ``:name`` parameters from ``args``.

    The statement runs as a subquery, so it is read-only.

    Args:
        tables: DataFrames that the statement can reference by name, in addition to the session's
            tables. They are scoped to this statement.
    """
    statement = _as_subquery(spark, sql)
    if not tables:
        return spark.sql(statement, args=dict(args or {}))
    frames = {f"table_{index}": frame for index, frame in enumerate(tables.values())}
    ctes = [
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, frames, strict=True)
    ]
    statement = statement.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {', '.join(ctes)} {statement}", args=dict(args or {}), **frames
    )


def _as_subquery(spark: SparkSession, sql: str) -> str:
    """Wrap a statement as a subquery, stripping trailing semicolons and any comments after them.

    Spark's parser distinguishes trailing semicolons from those in strings and comments: if the
    statement is valid, only trailing ones can make the wrapped query fail to parse.
    """
    parse = spark._jsparkSession.sessionState().sqlParser().parsePlan
    parse(sql)
    while True:
        try:
            parse(wrapped := f"SELECT * FROM (\n{sql}\n)")
            return wrapped
        except ParseException:
            if ";" not in sql:
                raise
            sql = sql.rpartition(";")[0]
