"""Column expressions for normalizing, validating and parsing strings.

Patterns end in ``\\z`` because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    lit,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    split,
    translate,
    when,
)

from tilegrid.options import FALLBACK_SIZE

ColumnOrName = Column | str


def to_column(value: ColumnOrName | int) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, since charts treat both as missing."""
    return nullif(text, lit(""))


def null_safe_key(text: ColumnOrName) -> Column:
    """Encode a nullable string as a non-null, collision-free key for array lookups."""
    return coalesce(concat(lit("="), to_column(text)), lit(""))


def null_to_blank(text: ColumnOrName) -> Column:
    """Convert null to an empty string, which is how missing values are rendered."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exceeds_byte_length(text: ColumnOrName, max_bytes: int) -> Column:
    """Return whether the string is longer than ``max_bytes`` in UTF-8. False for null."""
    return coalesce(octet_length(text) > max_bytes, lit(False))


def list_tokens(text: ColumnOrName) -> Column:
    """Split on commas into non-empty, untrimmed tokens. Return an empty array for null."""
    return array_remove(split(null_to_blank(text), ","), "")


def parse_size(text: ColumnOrName) -> Column:
    """Parse a user-entered, digits-only size from 1 to 9999.

    Return ``FALLBACK_SIZE`` for null or empty input, and null for invalid input.
    """
    text = blank_to_null(text)
    return when(isnull(text), FALLBACK_SIZE).when(
        text.rlike(r"^0*[1-9][0-9]{0,3}\z"), text.try_cast("int")
    )


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer from a string such as ``' 7 '``, ``'+7'``, ``'007'`` or ``'7.0'``.

    Return null for anything else, including fractions and values that overflow 64 bits.
    """
    return regexp_extract(text, r"^ *([+-]?[0-9]+)(?:\.0+)? *\z", 1).try_cast("bigint")


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint. Return null for anything else."""
    return regexp_extract(text, r"^[0-9]{1,18}\z", 0).try_cast("bigint")


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a number without an exponent or trailing zeros: ``1.50E-4`` becomes ``0.00015``."""
    pattern = r"^(-?)([0-9]\.?[0-9]*)E([+-]?[0-9]+)\z"
    sign, mantissa, exponent = (
        regexp_extract(number, pattern, group) for group in (1, 2, 3)
    )
    digits = replace(mantissa, lit("."))
    exponent = exponent.try_cast("int")
    zeros = repeat(lit("0"), F.abs(exponent))
    padded = when(exponent < 0, concat(zeros, digits)).otherwise(concat(digits, zeros))
    unsigned_decimal = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    plain_decimal = coalesce(concat(sign, unsigned_decimal), number)
    return regexp_replace(
        plain_decimal, r"^-(?=0\.0*\z)|\.0*\z|(\.[0-9]*[1-9])0+\z", "$1"
    )
