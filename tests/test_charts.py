"""Tests for rendering charts from a DataFrame, including ranking and column binding."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.awkward import URLS, VALUES
from tests.support import parse, collect_sorted_rows, get_element_texts
from tilegrid import ChartOptions, draw_charts, to_html
from tilegrid.operators.items import bind_items
from tilegrid.sources.sql import run_source

FRUIT = ["pear", "apple", "fig", "apple", "kiwi", "kiwi", "fig", "kiwi", "plum"]
TWO_COLORS = {"colors": "#ff0000,#00ff00", "square_size": 10, "per_column": 4}


@pytest.fixture
def source(spark):
    def create_source_df(values, urls=None, ids=None):
        ids = ids or range(1, len(values) + 1)
        rows = [
            (n, value, (urls or {}).get(n))
            for n, value in zip(ids, values, strict=True)
        ]
        return spark.createDataFrame(rows, "place BIGINT, category STRING, link STRING")

    return create_source_df


@pytest.mark.parametrize(
    ("mode", "ranking", "n_others"),
    [
        ("first", ["pear", "apple", "fig", "kiwi", "plum"], 6),
        ("frequent", ["kiwi", "apple", "fig", "pear", "plum"], 4),
    ],
)
def test_ranks_values_by_first_occurrence_or_frequency(source, mode, ranking, n_others):
    drawing = draw_charts(source(FRUIT), ChartOptions(mode=mode, **TWO_COLORS))
    assert collect_sorted_rows(drawing.values, "rank", "value") == list(
        enumerate(ranking, 1)
    )
    assert collect_sorted_rows(
        drawing.legend, "position", "label", "color", "n_rows"
    ) == [
        (1, ranking[0], "#ff0000", FRUIT.count(ranking[0])),
        (2, "apple", "#00ff00", 2),
        (3, "Others", "#000000", n_others),
    ]
    corners = [(x, y) for x in (2, 14, 26) for y in (24, 36, 48, 60)]
    assert collect_sorted_rows(drawing.placed_tiles(), "x", "y") == corners[:9]
    assert collect_sorted_rows(drawing.canvases, "width", "height") == [(38, 84)]


@pytest.mark.parametrize(
    ("mode", "ranking"),
    [("first", [None, "b", "10", "9", "B"]), ("frequent", ["b", None, "10", "9", "B"])],
)
def test_ranking_includes_blanks_and_breaks_ties_lexicographically(
    source, mode, ranking
):
    drawing = draw_charts(
        source([None, "b", "", "b", "10", "9", "B"]), ChartOptions(mode=mode)
    )
    assert collect_sorted_rows(drawing.values, "rank", "value") == list(
        enumerate(ranking, 1)
    )


def test_renders_html_with_escaping_disabled(source):
    options = ChartOptions(escape=False, **TWO_COLORS)
    (chart,) = to_html(source(FRUIT, {5: "/item/5"}), options, chart_id="7").collect()
    lines = chart.html.split("\n")
    assert (chart.chart_id, chart.n_items, len(lines)) == ("7", 9, 20)
    assert lines[0].endswith('<svg width="38" height="84"><defs>')
    assert (
        lines[1]
        == '<style type="text/css"><![CDATA[ .pear_7 { fill: #ff0000; } ]]></style>'
    )
    assert lines[9] == (
        '<g><title>kiwi</title><a xlink:href="/item/5" target="_blank"><rect x="14" y="24" '
        'width="10" height="10" class="Others_7" style="cursor:pointer;"/></a></g>'
    )
    assert get_element_texts(parse(chart.html), "p") == ["pear", "apple", "Others"]


def test_escaping_prevents_markup_injection(source):
    options = ChartOptions(
        colors="x;}<b>," + "red," * 40, others_label="<i>", others_color='"><b>'
    )
    (chart,) = to_html(
        source(VALUES, dict(enumerate(URLS, 1))), options, chart_id='"<'
    ).collect()
    page = parse(chart.html)
    assert get_element_texts(page, "title") == [value or None for value in VALUES]
    assert get_element_texts(page, "p") == [None, *VALUES[2:], "<i>"]
    links = [link.get("{xlink}href") for link in page.iter("a")]
    assert '/"><g>' in links and not any("script" in link for link in links)
    classes = {square.get("class") for square in page.iter("rect")}
    assert len(classes) == len(VALUES) - 1 and all(
        name.isidentifier() for name in classes
    )
    assert "x;}" not in chart.html


def test_empty_palette_groups_all_values_as_others(source):
    drawing = draw_charts(source(FRUIT), ChartOptions(colors=",,"))
    assert collect_sorted_rows(drawing.legend, "position", "is_other", "n_rows") == [
        (1, True, 9)
    ]


def test_id_gaps_can_place_tiles_outside_canvas(source):
    drawing = draw_charts(source("abc", ids=[1, 2, 100]), ChartOptions(**TWO_COLORS))
    assert collect_sorted_rows(drawing.canvases, "width") == [(14,)]
    assert collect_sorted_rows(drawing.placed_tiles(), "id", "x")[-1] == (100, 290)


@pytest.mark.parametrize("bad_id", [1, None, 0, -4])
def test_rejects_invalid_ids(source, bad_id):
    with pytest.raises(ValueError, match="positive and unique"):
        draw_charts(source("ab", ids=[1, bad_id]))


def test_empty_source_returns_no_data_message_and_validates_options(source):
    assert collect_sorted_rows(
        to_html(source([]), ChartOptions(no_data_message="None"))
    ) == [("1", 0, "None")]
    with pytest.raises(ValueError, match="no color set"):
        to_html(source([]), ChartOptions(palette_name="missing"))


def test_binds_columns_by_position_and_formats_numbers_as_plain_decimals(spark):
    rows = [(1.0, Decimal("7.00"), 1e7), (None, Decimal("7.50"), 0.25)]
    df = spark.createDataFrame(rows, "url DOUBLE, url DECIMAL(5,2), id DOUBLE")
    assert collect_sorted_rows(bind_items(df)) == [
        (1, "7", "10000000"),
        (None, "7.5", "0.25"),
    ]


@pytest.mark.parametrize("item_id", ["1.5", "1.5D", "'n/a'", "1E30"])
def test_rejects_non_integer_ids(spark, item_id):
    with pytest.raises(PySparkException, match="not a whole"):
        bind_items(run_source(spark, f"SELECT {item_id}, 'a', NULL")).collect()


@pytest.mark.parametrize("n_columns", [2, 21])
def test_source_requires_three_to_twenty_columns(spark, n_columns):
    with pytest.raises(ValueError, match="3 to 20 columns"):
        bind_items(run_source(spark, "SELECT " + ", ".join(["1"] * n_columns)))


def test_source_query_binds_parameters_without_leaking_temp_views(spark):
    sql = "WITH odd AS (SELECT id FROM numbers WHERE id % 2 = 1) SELECT id, '{x}', :link FROM odd;"
    result_df = run_source(spark, sql, {"link": "'; --"}, {"numbers": spark.range(3)})
    assert collect_sorted_rows(result_df) == [(1, "{x}", "'; --")]
    assert not spark.catalog.tableExists("numbers")


@pytest.mark.parametrize(
    ("sql", "value"),
    [
        ("SELECT 1, 'a', NULL; -- done", "a"),
        ("SELECT 1, 'a; --', NULL", "a; --"),
        ("SELECT 1 -- first; then\n, ';', NULL ; /* it's; over */ ;", ";"),
    ],
)
def test_source_query_allows_trailing_semicolons_and_comments(spark, sql, value):
    assert collect_sorted_rows(run_source(spark, sql)) == [(1, value, None)]


@pytest.mark.parametrize(
    "sql", ["SELECT 1, 2, 3; SELECT 4, 5, 6", "DROP TABLE orders;"]
)
def test_rejects_multiple_statements_and_ddl(spark, sql):
    with pytest.raises(PySparkException):
        run_source(spark, sql)


def test_formats_large_and_small_numbers_without_scientific_notation(spark):
    numbers = [12345678.5, 0.0001, -1.5e-7, 1e22, 100.0, -0.0, float("nan")]
    df = spark.createDataFrame(enumerate(numbers), "id INT, value DOUBLE")
    expected = [
        "12345678.5",
        "0.0001",
        "-0.00000015",
        "1" + "0" * 22,
        "100",
        "0",
        "NaN",
    ]
    items_df = bind_items(df.selectExpr("*", "0.000000010BD"))
    assert collect_sorted_rows(items_df) == [
        (n, text, "0.00000001") for n, text in enumerate(expected)
    ]


def test_supports_palettes_with_over_1000_colors(spark, at_scale):
    options = ChartOptions(
        colors=",".join(f"#{n:06x}" for n in range(1, 1201)), mode="frequent"
    )
    drawing = draw_charts(
        spark.range(1, 1301).selectExpr("id", "9999 - id", "NULL"), options
    )
    expected = [(n, str(8698 + n), f"#{n:06x}", 1) for n in range(1, 1201)]
    entries = collect_sorted_rows(
        drawing.legend, "position", "label", "color", "n_rows"
    )
    assert entries == [*expected, (1201, "Others", "#000000", 100)]


def test_expected_chart_without_rows_returns_no_data_message(spark):
    source_df = spark.range(1, 3).selectExpr("id", "'a'", "NULL", "0L AS team")
    options = ChartOptions(no_data_message="None")
    populated, empty = collect_sorted_rows(
        to_html(source_df, options, by="team", expected=spark.range(2))
    )
    assert populated[:2] == (0, 2) and empty == (1, 0, "None")
