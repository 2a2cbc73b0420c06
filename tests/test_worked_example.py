"""A small example with expected results computed by hand, independently of any SQL.

Chart 1 has two colors and three values: null ranks first, and "10" and "9" tie at the cutoff.
Chart 2 uses a stored color set whose first slot is blank, and has a duplicate id, a missing id and
a value that matches the color placeholder. Chart 3 has no rows and chart 9 is unknown. The
``javascript:`` link is a dummy value.
"""

from datetime import timedelta

import pytest

from tests.support import (
    MONDAY,
    collect_sorted_rows,
    run_cases_concurrently,
    write_tables,
)
from tilegrid.cli import get_chart_commands

DAYS = [MONDAY + timedelta(offset) for offset in range(41)]
MON, TUE, _, THU = (day.date() for day in DAYS[:4])
TOKEN, BLACK, SOOT, MAROON, OTHER = (
    "#COLOR#",
    "#000000",
    "#0a0a0a",
    "#1e0000",
    "Other values",
)
ROWS = [
    *[(1, 1, "9"), (1, 2, None), (1, 3, "10"), (1, 15, None)],
    *[(2, 1, TOKEN), (2, 2, "b"), (2, 3, "b"), (2, 3, "c"), (2, None, TOKEN)],
    (9, 1, "b"),
]
URLS = ["/a?b&c", None, "javascript:x", *[None] * 7]
POSITIONED_ROWS = [(*row, url) for row, url in zip(ROWS, URLS, strict=True) if row[1]]
TABLES = {
    "charts": [
        (1, 5, "", "1", f"{BLACK},,{SOOT}", MAROON, None, "2", "1", "3", "Rest"),
        (2, 5, "", None, "red", None, "holey", "1"),
        (3, None, "", "1", "RED", None, None, None, "ten", None, None, "<i>None</i>"),
    ],
    "chart_rows": [
        (*row[:2], "" if row[1:] == (2, None) else row[2], url, DAYS[0], DAYS[load_day])
        for row, url, load_day in zip(
            ROWS, URLS, [0, 0, 0, 3, 0, 0, 0, 1, 0, 0], strict=True
        )
    ],
    "row_changes": [
        (1, 1, 3, "U", "z", None, MONDAY),
        (2, 2, 3, "D", None, None, MONDAY),
    ],
    "source_rows": [
        (1, 1, [" +7.0", "a", ""]),
        (2, 1, ["7.5", "b", "/b"]),
        (3, 1, ["8"]),
    ],
    "color_sets": [(1, "holey", "gray"), (2, "plain", None)],
    "colors": [(3, None, 1), (4, "blue", 1), (5, "red", 2), (6, "tan", 77)],
    "set_inserts": [(1, 2, "holey", "#1234567")],
    "color_inserts": [(1, None, "gold", 1), (2, 6, "pink", 88), (3, None, None, None)],
    "nation": [(7, "PERU")],
    "customer": [(1, "A", 7, 0.0, "AUTO"), (2, "B", None, 0.0, "AUTO")],
    "orders": [
        (10, 1, "O", 1.0, DAYS[1], "HIGH"),
        (11, 1, "F", 1.0, DAYS[0], "LOW"),
        (12, 2, "F"),
    ],
    "events": [(0, None, 4), (1, None, None), (2, None, 4)],
    "part": [(0, "p", "X"), (1, "q", "")],
    "pages": [(0, "https://charts.example/a")],
    "lineitem": [
        {"l_partkey": part_key, "l_shipdate": ship_date}
        for part_key, ship_date in [
            (0, DAYS[0]),
            (0, DAYS[1]),
            (1, DAYS[40]),
            (0, None),
        ]
    ],
}


def append_columns(*columns, rows=ROWS):
    return [(*row, *values) for row, *values in zip(rows, *columns, strict=True)]


def append_coordinates(rows):
    """Append x and y to rows whose second field is a position in the default grid's first column."""
    return [(*row, 2, 2 + 22 * row[1]) for row in rows]


def style_rule_markup(css_class, color):
    return f'<style type="text/css"><![CDATA[ .{css_class} {{ fill: {color}; }} ]]></style>'


def square_markup(title, y, css_class, link=None, size=20):
    rect = f'<rect x="2" y="{y}" width="{size}" height="{size}" class="{css_class}" '
    rect += 'style="cursor:pointer;"/>'
    body = f'<a xlink:href="{link}" target="_blank">{rect}</a>' if link else rect
    return f"<g><title>{title or ''}</title>{body}</g>"


def legend_entry_markup(size, color, caption):
    return (
        f'<div style="display: inline-block; margin: 5px;"><div style=" width: {size}px; height: '
        f"{size}px; background-color: {color}; margin: 5px; display: inline-block; vertical-align: "
        'middle;"></div><p style="display: inline-block; margin: 5px; vertical-align: middle;">'
        f"{caption}</p></div>"
    )


def expected_order_history(chart_id, *priorities):
    entries = [*zip(priorities, ["red", "green"], strict=False), ("Others", BLACK)]
    lines = [
        '<div style="display: inline-block; vertical-align: baseline; width: 100%; overflow-x: '
        'auto;"><svg width="14" height="64"><defs>',
        *[style_rule_markup(f"{label}_{chart_id}", color) for label, color in entries],
        "</defs>",
        *[
            square_markup(priority, 24 + 12 * i, f"{priority}_{chart_id}", size=10)
            for i, priority in enumerate(priorities)
        ],
        "</svg></div>",
        '<div style="display: inline-block; vertical-align: baseline;">',
        *[legend_entry_markup(10, color, label) for label, color in entries],
        "</div>",
    ]
    return chart_id, len(priorities), "\n".join(lines)


def expected_percentage_squares(chart_id, *shares):
    entries = [
        (rank, label)
        for rank, (label, share) in enumerate(shares, 1)
        for _ in range(share)
    ]
    coordinates = [(x, y) for x in range(2, 222, 22) for y in range(24, 244, 22)]
    return [(chart_id, i + 1, *entries[i], *coordinates[i]) for i in range(100)]


TABLE_RANKS = [5, 3, 4, 3, 2, 1, 1, 6, None, 1]
EIGHT_COLORS = dict(
    enumerate("#c9452f #e3a72b #1f7a85 #35589c #5f9a3e #8b4aa8".split(), 1)
)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="module")
def results(request, spark, example):
    return run_cases_concurrently(
        request,
        lambda name: collect_sorted_rows(get_chart_commands()[name](spark, example)),
    )


def test_replaces_color_placeholder_only_in_style_rules(spark, example):
    fragments = get_chart_commands()["chart_fragments"](spark, example).filter(
        "chart_id = 2 AND seq = 1"
    )
    assert collect_sorted_rows(fragments, "section", "markup") == [
        (2, style_rule_markup("red_2", "red")),
        (4, square_markup(TOKEN, 24, f"{TOKEN}_2")),
        (7, legend_entry_markup(20, "red", TOKEN)),
    ]
