import html

import pytest
from pyspark.sql.functions import lit

from tests.awkward import LARGEST_ID, VALUES
from tilegrid.functions import colors, markup, text
from tilegrid.functions.geometry import Grid
from tilegrid.options import ChartOptions


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against an {input: expected} dict."""

    def assert_results(build_expr, cases, data_type="STRING"):
        df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
        assert dict(df.select("given", build_expr("given")).collect()) == cases

    return assert_results


def test_list_tokens_drops_empty_tokens_and_preserves_whitespace(check):
    cases = {
        None: [],
        "": [],
        ",,": [],
        ",red,,red,": ["red", "red"],
        "a, b, ": ["a", " b", " "],
    }
    check(text.list_tokens, cases)


def test_parse_size_requires_ascii_digits_and_defaults_when_blank(check):
    invalid = dict.fromkeys(
        ["0", "10000", "7.5", "+5", " 5", "5\n", "\u0665", "9" * 30]
    )
    check(text.parse_size, {None: 20, "": 20, "015": 15, "9999": 9999} | invalid)


def test_parse_whole_number_never_rounds(check):
    valid = dict.fromkeys([" 7 ", "+7", "007", "7.00"], 7) | {
        str(LARGEST_ID): LARGEST_ID
    }
    invalid = dict.fromkeys(
        [None, "7.5", "7.", "1e2", "\t7", "7\n", str(LARGEST_ID + 1)]
    )
    check(text.parse_whole_number, valid | invalid)


def test_ascii_lower_preserves_non_ascii_characters(check):
    check(text.ascii_lower, {"#FFaa00": "#ffaa00", "\u00c9CRU": "\u00c9cru"})


def test_length_limit_is_measured_in_bytes(check):
    cases = {None: False, "1234": False, "\u00e9\u00e9": False, "\u00e9\u00e9a": True}
    check(lambda column: text.exceeds_byte_length(column, 4), cases)


def test_only_http_and_relative_links_are_safe(check):
    safe = [
        "https://a.example/x:y",
        "HTTP://a.example",
        "/a:b",
        "page#a:b",
        "?a:b",
        "plain",
    ]
    # Synthetic script injection URLs.
    unsafe = [
        None,
        "javascript:go()",
        " https://a.example",
        "java\nscript:go()",
        "http\u017f://a",
    ]
    check(markup.is_safe_link, dict.fromkeys(safe, True) | dict.fromkeys(unsafe, False))


def test_only_named_and_hex_colors_are_safe(check):
    cases = {
        "Navy": True,
        "#f80": True,
        "#00FF00": True,
        "#f800": False,
        "red\n": False,
    }
    check(colors.is_safe_color, cases | {"x;}<b>": False})


def test_escaping_round_trips_and_matches_html_unescape(spark):
    values_df = spark.createDataFrame(
        [(value,) for value in VALUES if value], "value STRING"
    )
    escaped_df = values_df.withColumn(
        "escaped", markup.escape_text("value", one_line=True)
    )
    for value, escaped, unescaped in escaped_df.select(
        "*", markup.unescape_text("escaped")
    ).collect():
        assert not set(escaped) & set("<>\"'\r\n")
        assert unescaped == html.unescape(escaped) == value


def test_templates_render_null_as_empty_string(check):
    cases = {None: "{ } 3", "{x}": "{ {x}} 3"}
    check(lambda column: markup.fill("{{ {a}}} {b}", a=column, b=3), cases)


@pytest.mark.parametrize(
    ("n_items", "size", "per_column", "canvas", "ticks", "lowest_edge"),
    [
        (1, 20, 15, (24, 364), [], 44),
        (74, 20, 15, (112, 364), [], 352),
        (75, 20, 15, (112, 364), [(75, 90, 5)], 352),
        (21, 10, 2, (134, 64), [(10, 50, 5), (20, 110, 10)], 46),
        (15, 10, 15, (14, 194), [], 202),
    ],
)
def test_grid_computes_canvas_size_and_ticks(
    spark, n_items, size, per_column, canvas, ticks, lowest_edge
):
    grid = Grid(size, per_column)
    layout_columns = {
        "tick": grid.tick("id"),
        "w": grid.width(lit(n_items)),
        "h": grid.height(),
    }
    tiles = (
        spark.range(1, n_items + 1)
        .withColumns(grid.corner("id") | layout_columns)
        .collect()
    )
    assert (tiles[0].w, tiles[0].h) == canvas
    assert [(tile.id, tile.x, tile.tick) for tile in tiles if tile.tick] == ticks
    assert max(tile.y for tile in tiles) + size == lowest_edge


def test_coordinates_are_exact_for_large_ids(check):
    expected = {
        item_id: (item_id - 1) // 15 * 22 + 2 for item_id in (2**53 + 14, LARGEST_ID)
    }
    check(Grid().x, expected | {LARGEST_ID: None}, "BIGINT")
    check(Grid().x_text, {item_id: str(x) for item_id, x in expected.items()}, "BIGINT")


def test_blank_option_fallbacks_differ_from_defaults():
    defaults = ChartOptions()
    blank = ChartOptions(per_column=None, others_label="", others_color=None)
    assert (defaults.per_column, defaults.others_label, len(defaults.palette)) == (
        15,
        "Others",
        19,
    )
    assert (blank.per_column, blank.others_label) == (20, "Other values")
    assert blank.others_color == "#000000"


@pytest.mark.parametrize(
    "bad",
    [
        {"colors": "#ff0000, #00ff00"},
        {"others_color": "lightslategray"},
        {"square_size": 0},
        {"per_column": 7.5},
        {"per_column": True},
        {"mode": "random"},
        {"colors": "red", "palette_name": "house"},
    ],
)
def test_rejects_invalid_options(bad):
    with pytest.raises(ValueError):
        ChartOptions(**bad)
