"""Coordinates of squares and axis ticks, computed with exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    try_add,
    try_multiply,
    when,
)

from tilegrid.functions.text import ColumnOrName, to_column
from tilegrid.options import DEFAULT_PER_COLUMN, DEFAULT_SQUARE_SIZE

# In pixels: the gap between squares, the height of the top axis, and the tick label baseline.
GAP = 2
AXIS_HEIGHT = 24
TICK_Y = 20

COLUMNS_PER_TICK = 5


def div(dividend: ColumnOrName | int, divisor: ColumnOrName | int) -> Column:
    """Perform integer division. ``/`` casts to double and loses precision for ids above 2**53."""
    return call_function("div", to_column(dividend), to_column(divisor))


def get_block_index(position: ColumnOrName, block_size: ColumnOrName | int) -> Column:
    """Return the 0-based block index of a 1-based position."""
    return div(to_column(position) - 1, block_size)


class Grid:
    """A grid that lays out positive ids in column-major order, starting at the top left.

    Each size is either a constant or a column of per-chart values.
    """

    def __init__(
        self,
        square_size: ColumnOrName | int = DEFAULT_SQUARE_SIZE,
        per_column: ColumnOrName | int = DEFAULT_PER_COLUMN,
    ) -> None:
        self.square_size = to_column(square_size)
        self.per_column = to_column(per_column)
        self._pitch = self.square_size + GAP

    @classmethod
    def per_chart(cls) -> Grid:
        """Create a grid sized by a DataFrame's ``square_size`` and ``per_column`` columns."""
        return cls("square_size", "per_column")

    def column(self, position: ColumnOrName) -> Column:
        return get_block_index(position, self.per_column)

    def row(self, position: ColumnOrName) -> Column:
        return (to_column(position) - 1) % self.per_column

    def x(self, position: ColumnOrName) -> Column:
        """Return the left edge of a square, or null on 64-bit overflow."""
        return try_add(try_multiply(self.column(position), self._pitch), lit(GAP))

    def x_text(self, position: ColumnOrName) -> Column:
        """Return the left edge of a square as a decimal string, exact for any id."""
        decimal_x = self.column(position).cast("decimal(19,0)") * self._pitch + GAP
        return coalesce(self.x(position).cast("string"), decimal_x.cast("string"))

    def y(self, position: ColumnOrName) -> Column:
        return self.row(position) * self._pitch + AXIS_HEIGHT

    def corner(self, position: ColumnOrName) -> dict[str, Column]:
        """Return a square's top-left ``x`` and ``y`` as a mapping for ``withColumns``."""
        return {"x": self.x(position), "y": self.y(position)}

    def has_tick(self, position: ColumnOrName) -> Column:
        """Return whether the square is the last in a tick column (every fifth column)."""
        return to_column(position) % (self.per_column * COLUMNS_PER_TICK) == 0

    def tick(self, position: ColumnOrName) -> Column:
        """Return the tick label for the square's column, or null if the square has no tick."""
        return when(self.has_tick(position), div(position, self.per_column))

    def width(self, n_items: ColumnOrName) -> Column:
        """Return the canvas width for ``n_items`` squares. Ids with gaps can overflow the canvas."""
        n_columns = div(to_column(n_items) + self.per_column - 1, self.per_column)
        return n_columns * self._pitch + GAP

    def height(self) -> Column:
        """Return the canvas height.

        Only two square heights are reserved for all gaps combined, which may not be enough.
        """
        return ((self.per_column + 2) * self.square_size + AXIS_HEIGHT).cast("bigint")
