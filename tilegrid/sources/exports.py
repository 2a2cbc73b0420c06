"""Read folders of chart rows exported as CSV or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilegrid.sources.tables import blanks_to_nulls

EXPORT_SCHEMA = "chart_id BIGINT, id STRING, value STRING, url STRING"

# Options that round-trip any text: quotes, backslashes, line breaks and surrounding whitespace.
FORMATS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
}


def read_export(
    spark: SparkSession, folder: str, file_format: str, **options: str
) -> DataFrame:
    """Read exported records, keeping the raw text of corrupt records in ``malformed``.

    CSV files are not splittable because quoted fields may span lines, so export multiple files.

    Args:
        options: Reader options that override the defaults of the format.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {sorted(FORMATS)}, not {file_format!r}"
        )
    records = (
        spark.read.format(file_format)
        .schema(f"{EXPORT_SCHEMA}, malformed STRING")
        .options(
            **FORMATS[file_format] | options, columnNameOfCorruptRecord="malformed"
        )
        .load(folder)
    )
    return blanks_to_nulls(records, "id", "value", "url")
