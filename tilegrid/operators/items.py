"""Parse and validate source rows into items, the rows that are rendered as squares.

A row is a valid item if its id is positive and unique within its chart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from tilegrid.functions.text import (
    blank_to_null,
    exceeds_byte_length,
    parse_whole_number,
    format_plain_decimal,
)
from tilegrid.operators.joins import (
    is_small,
    count_rows_per_key,
    lookup,
    estimate_rows_per_key,
    sparse_lookup,
    split_by_keys,
)
from tilegrid.options import MAX_TEXT_BYTES
from tilegrid.sources.scratch import materialize

CHART_KEY = ("chart_id",)
SQUARE_KEY = ("chart_id", "id")

MIN_SOURCE_COLUMNS = 3
MAX_SOURCE_COLUMNS = 20

# The duplicate pre-check groups ids into ranges of this size, with one bitmask per range.
IDS_PER_RUN = 32


def bind_items(source_df: DataFrame, by: str | None = None) -> DataFrame:
    """Map the first three columns to ``id``, ``value`` and ``url``, regardless of name or type.

    The column named ``by`` becomes ``chart_id``, and any other columns are dropped. A non-integer
    id fails the job, because coercing it would put the item in the wrong square.

    Raises:
        ValueError: If there are fewer than 3 or more than 20 columns, or none is named ``by``.
    """
    col_names = source_df.columns
    if not MIN_SOURCE_COLUMNS <= len(col_names) <= MAX_SOURCE_COLUMNS:
        raise ValueError(
            f"a source needs {MIN_SOURCE_COLUMNS} to {MAX_SOURCE_COLUMNS} columns, not {len(col_names)}"
        )
    if by is not None and col_names.count(by) != 1:
        raise ValueError(f"the source needs exactly one column named {by!r}")
    typed_cols = [
        (col(f"_{index}"), field.dataType)
        for index, field in enumerate(source_df.schema)
    ]
    chart_cols = (
        [] if by is None else [col(f"_{col_names.index(by)}").alias("chart_id")]
    )
    return source_df.toDF(*[f"_{index}" for index in range(len(col_names))]).select(
        *chart_cols,
        _as_id(*typed_cols[0]).alias("id"),
        _as_text(*typed_cols[1]).alias("value"),
        _as_text(*typed_cols[2]).alias("url"),
    )


def chart_keys(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of the first column as ``chart_id``."""
    col_names = ["chart_id", *[f"_{index}" for index in range(1, len(df.columns))]]
    return (
        df.toDF(*col_names).select(*CHART_KEY).filter("chart_id IS NOT NULL").distinct()
    )


def bind_cells(df: DataFrame) -> DataFrame:
    """Parse the ``cells`` string array into ``id``, ``value`` and ``url``, then validate the rows."""
    id_text, value, url = (blank_to_null(get("cells", index)) for index in range(3))
    n_cells = coalesce(array_size("cells"), lit(0))
    row_error = (
        when(~n_cells.between(MIN_SOURCE_COLUMNS, MAX_SOURCE_COLUMNS), "bad_columns")
        .when(isnull(id_text), "missing_id")
        .when(expr("id IS NULL OR id < 1"), "bad_id")
        .when(
            exceeds_byte_length("value", MAX_TEXT_BYTES)
            | exceeds_byte_length("url", MAX_TEXT_BYTES),
            "too_long",
        )
    )
    parsed = df.withColumns(
        {"id": parse_whole_number(id_text), "value": value, "url": url}
    )
    return validate_rows(parsed, row_error)


def invalid_id_reason() -> Column:
    """Return the reason a row's ``id`` is invalid, or null if it is valid."""
    return when(isnull("id"), "missing_id").when(col("id") < 1, "bad_id")


def validate_rows(
    df: DataFrame, row_error: Column | None = None, charts: DataFrame | None = None
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid items.

    Args:
        row_error: Row-level rejection reason; defaults to :func:`invalid_id_reason`. Rows that
            fail this check are excluded from duplicate detection.
        charts: If given, rows whose ``chart_id`` is not in this DataFrame are also rejected.
    """
    key_cols = ["chart_id", "_claim"]
    checked = df.withColumn(
        "reason", invalid_id_reason() if row_error is None else row_error
    )
    checked = checked.withColumn("_claim", expr("IF(reason IS NULL, id, NULL)"))
    possible_duplicates, _ = split_possible_duplicates(checked, "_claim", charts)
    key_counts = count_rows_per_key(possible_duplicates, key_cols)
    rejection_reason = when(col("n_rows") > 1, "repeated_id")
    if charts is not None:
        known_charts = charts.selectExpr("chart_id", "true AS _known")
        key_counts = lookup(
            key_counts,
            known_charts,
            CHART_KEY,
            sizes=estimate_rows_per_key(df, CHART_KEY),
        )
        rejection_reason = when(isnull("_known"), "unknown_chart").otherwise(
            rejection_reason
        )
    rejected_keys = key_counts.select(
        *key_cols, "n_rows", rejection_reason.alias("_refusal")
    )
    rejected_keys = materialize(rejected_keys.filter("_refusal IS NOT NULL"))
    return (
        sparse_lookup(
            checked, rejected_keys.drop("n_rows"), key_cols, sizes=rejected_keys
        )
        .withColumn("reason", coalesce("reason", "_refusal"))
        .drop("_claim", "_refusal")
    )


def split_possible_duplicates(
    df: DataFrame, id_col: str = "id", charts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose id is known to be unique in their chart.

    Only one bitmask is shuffled per id range: a range contains a duplicate if it has more rows than
    set bits. Rows with the same key stay together. ``df`` is rescanned for each of the two results.

    Args:
        id_col: Name of the id column. Rows with a null id count as possible duplicates.
        charts: If given, rows with an unknown ``chart_id`` also count as possible duplicates.
    """
    if is_small(df):
        return df, df.limit(0)
    range_key = ["chart_id", "_run"]
    bucketed = df.withColumn("_run", expr(f"{id_col} div {IDS_PER_RUN}"))
    n_distinct_ids = (
        f"bit_count(bit_or(shiftleft(1L, int(pmod({id_col}, {IDS_PER_RUN})))))"
    )
    id_ranges = bucketed.groupBy(*range_key).agg(
        expr(f"count(*) <=> {n_distinct_ids} AS _clear")
    )
    if charts is not None:
        known_charts = charts.selectExpr("chart_id", "true AS _known")
        id_ranges = lookup(
            id_ranges,
            known_charts,
            CHART_KEY,
            sizes=estimate_rows_per_key(df, CHART_KEY),
        )
        id_ranges = id_ranges.withColumn(
            "_clear", expr("_clear AND _known IS NOT NULL")
        )
    possible_duplicates, unique_rows = split_by_keys(
        bucketed,
        materialize(id_ranges.filter("NOT _clear").select(*range_key)),
        range_key,
    )
    return possible_duplicates.drop("_run"), unique_rows.drop("_run")


def filter_valid_items(df: DataFrame) -> DataFrame:
    """Filter to valid items in a single shuffle. Use :func:`validate_rows` to keep invalid rows too."""
    payload_aggs = [
        any_value(name).alias(name) for name in df.columns if name not in SQUARE_KEY
    ]
    return (
        df.filter("id > 0")
        .groupBy(*SQUARE_KEY)
        .agg(expr("count(*) AS _claims"), *payload_aggs)
        .filter("_claims = 1")
        .drop("_claims")
    )


def require_valid_items(df: DataFrame) -> None:
    """Check that every row is a valid item.

    Raises:
        ValueError: If any id is null, less than 1 or duplicated within its chart.
    """
    violation = (
        count_rows_per_key(df, SQUARE_KEY)
        .filter(invalid_id_reason().isNotNull() | (col("n_rows") > 1))
        .first()
    )
    if violation is not None:
        raise ValueError(
            f"ids must be positive and unique, but chart {violation.chart_id!r} "
            f"has {violation.n_rows} row(s) with id {violation.id}"
        )


def _as_text(column: Column, data_type: DataType) -> Column:
    text = column.cast("string")
    # Normalize numbers so that equal values fall in the same category regardless of type.
    return (
        format_plain_decimal(text)
        if isinstance(data_type, FractionalType)
        else blank_to_null(text)
    )


def _as_id(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return column.cast("bigint")
    text = _as_text(column, data_type)
    parse_error = raise_error(concat(lit("id is not a whole 64-bit number: "), text))
    return when(text.isNotNull(), coalesce(parse_whole_number(text), parse_error))
