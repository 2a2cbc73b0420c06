"""Column expressions for validating, parsing and formatting colors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, floor, format_string, substring

from tilegrid.functions.text import ColumnOrName, to_column

CHANNELS = ("red", "green", "blue")


def is_rgb(color: ColumnOrName) -> Column:
    """Return whether the color is in ``#rrggbb`` format (case-insensitive)."""
    return to_column(color).rlike(r"^#[0-9A-Fa-f]{6}\z")


def is_safe_color(color: ColumnOrName) -> Column:
    """Return whether the color is safe to embed in CSS: a name, ``#rgb`` or ``#rrggbb``."""
    return to_column(color).rlike(r"^(?:[A-Za-z]+|#[0-9A-Fa-f]{3}|#[0-9A-Fa-f]{6})\z")


def parse_rgb_channels(color: ColumnOrName) -> dict[str, Column]:
    """Parse a ``#rrggbb`` color into red, green and blue channels, each from 0 to 255."""
    return {
        channel: conv(substring(color, 2 + 2 * index, 2), 16, 10).try_cast("int")
        for index, channel in enumerate(CHANNELS)
    }


def to_rgb(*channels: ColumnOrName) -> Column:
    """Round the red, green and blue channels and format them as lowercase ``#rrggbb``."""
    return format_string(
        "#%02x%02x%02x", *[floor(to_column(channel) + 0.5) for channel in channels]
    )
