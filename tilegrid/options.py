"""Chart options, their defaults and the limits on stored text."""

from __future__ import annotations

from dataclasses import dataclass

# Maximum lengths of the stored text columns, in UTF-8 bytes.
MAX_COLOR_BYTES = 7
MAX_NAME_BYTES = 100
MAX_TEXT_BYTES = 4000

# Upper bound for both the square size and the number of squares per column.
MAX_SIZE = 9999

# The built-in palette: its name, its colors in slot order, and its "others" color.
DEFAULT_SET_NAME = "default set"
DEFAULT_COLORS = (
    "#808080,#dedede,#00de00,#0000de,#dede00,#de00de,#00dede,#a00000,#00a000,#0000a0,"
    "#808000,#800080,#008080,#600000,#006000,#000060,#606000,#600060,#006060"
)
DEFAULT_OTHERS_COLOR = "#000000"
DEFAULT_SLOTS = len(DEFAULT_COLORS.split(","))

# Defaults for a new chart.
DEFAULT_SQUARE_SIZE = 20
DEFAULT_PER_COLUMN = 15
DEFAULT_OTHERS_LABEL = "Others"

# Fallbacks for null or empty options. These differ from the defaults for a new chart.
FALLBACK_SIZE = 20
FALLBACK_OTHERS_LABEL = "Other values"

# The id of a standalone chart. Ids prevent CSS class name collisions between charts.
DEFAULT_CHART_ID = "1"

FIRST = "first"
FREQUENT = "frequent"


@dataclass(frozen=True)
class ChartOptions:
    """Options shared by all charts rendered in one call.

    Attributes:
        colors: Comma-separated colors. Empty tokens are skipped and whitespace is not trimmed.
        palette_name: A stored palette to use instead of ``colors``. It defines its own "others"
            color. If neither option is set, the built-in colors are used.
        others_color: The color for values without a palette slot.
        mode: ``"first"`` colors the values with the smallest ids, ``"frequent"`` the most frequent.
        square_size: The side length of a square in pixels.
        per_column: The number of squares in a column.
        others_label: The caption for values without a palette slot.
        no_data_message: Shown in place of an empty chart. Treated as trusted markup.
        escape: Whether to treat values, links, labels and colors as untrusted.

    Raises:
        ValueError: If the options are invalid.
    """

    colors: str | None = None
    palette_name: str | None = None
    others_color: str | None = DEFAULT_OTHERS_COLOR
    mode: str = FIRST
    square_size: int | None = DEFAULT_SQUARE_SIZE
    per_column: int | None = DEFAULT_PER_COLUMN
    others_label: str | None = DEFAULT_OTHERS_LABEL
    no_data_message: str | None = ""
    escape: bool = True

    def __post_init__(self) -> None:
        fallbacks = {
            "others_color": DEFAULT_OTHERS_COLOR,
            "square_size": FALLBACK_SIZE,
            "per_column": FALLBACK_SIZE,
            "others_label": FALLBACK_OTHERS_LABEL,
            "no_data_message": "",
        }
        for name, fallback in fallbacks.items():
            if getattr(self, name) in (None, ""):
                object.__setattr__(self, name, fallback)
        self._validate()

    @property
    def palette(self) -> list[str]:
        """The inline colors in slot order."""
        colors = DEFAULT_COLORS if self.colors is None else self.colors
        return [token for token in colors.split(",") if token]

    def _validate(self) -> None:
        if self.colors is not None and self.palette_name is not None:
            raise ValueError("give either colors or palette_name, not both")
        if self.mode not in (FIRST, FREQUENT):
            raise ValueError(
                f"mode must be {FIRST!r} or {FREQUENT!r}, not {self.mode!r}"
            )
        for name in ("square_size", "per_column"):
            size = getattr(self, name)
            if type(size) is not int or not 1 <= size <= MAX_SIZE:
                raise ValueError(
                    f"{name} must be an integer from 1 to {MAX_SIZE}, not {size!r}"
                )
        for color in (*self.palette, self.others_color):
            if len(color.encode()) > MAX_COLOR_BYTES:
                raise ValueError(
                    f"color {color!r} is longer than {MAX_COLOR_BYTES} bytes"
                )


DEFAULT_OPTIONS = ChartOptions()
