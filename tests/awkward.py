"""Small test tables covering the edge cases that the schemas allow.

All text is synthetic test data, including the malicious markup and script URLs.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import MONDAY

SKEWED_CHART_ID = 7
LARGEST_ID = 2**63 - 1

VALUES = [
    *(
        None,
        "",
        " ",
        "a",
        "a ",
        "A",
        "10",
        "9",
        "Others",
        "Other values",
        "#COLOR#",
        "$1\\",
        "a,b",
    ),
    *(
        "caf\u00e9",
        "cafe\u0301",
        "\uff5a",
        "\U0001f7e6",
        "one\ntwo",
        "one\r\ntwo",
        "end\n",
        "\r",
    ),
    *(
        '<b>&"',
        "it's",
        "&amp;",
        "&#10;",
        "]]>",
        '</title><text x="1" y="20" fill="#808080">',
        '""',
    ),
    *("\u00e9" * 2000, "\u00e9" * 2001, "_ok-1", "-lead"),
]
URLS = [
    *(
        None,
        None,
        "",
        "/item?a=1&b=2",
        "https://charts.example/a:b",
        "HTTP://charts.example",
    ),
    *(
        "javascript:go()",
        " https://charts.example",
        "java\nscript:go()",
        "http\u017f://x.example",
    ),
    *(
        "page#a:b",
        "?q=a:b",
        "http:/half",
        '/"><g>',
        "//cdn.example",
        "plain",
        "/" + "u" * 4000,
    ),
]
COLORS = [
    *(
        "#000000",
        "#1e0000",
        "#1f0000",
        "#3c3d3e",
        "#3D3C3B",
        "#ffffff",
        "#FFFFFF",
        "#f0f0f0",
    ),
    *(
        "#f80",
        "red",
        "Red",
        " ",
        "#12345g",
        "x;}<b>",
        "\u00c9cru",
        "\u00e9cru",
        "$0\\",
        "red\n",
    ),
]
SIZES = [None, "", "1", "2", "3", "3", "015", "20", "9999"]
BAD_SIZES = ["0", "10000", "7.5", "ten", " 5", "5\n", "+5", "\u0665", "9" * 30]
ID_TEXTS = [
    *(
        None,
        "",
        " ",
        " 7 ",
        "+7",
        "007",
        "7.0",
        "7.",
        "7.5",
        "8\n",
        "\t9",
        "-3",
        "0",
        "1e2",
    ),
    *("\u0661", str(LARGEST_ID), str(LARGEST_ID + 1), "0" * 30 + "5", "9" * 18),
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list]:
    rng = random.Random(seed)
    return (
        _generate_catalog_tables(rng)
        | _generate_chart_tables(rng)
        | _generate_staging_tables(rng)
        | _generate_business_tables(rng)
    )


def _generate_catalog_tables(rng: random.Random) -> dict[str, list]:
    names = [
        None,
        None,
        "",
        "house",
        "House",
        "house ",
        *(f"set {n}" for n in range(34)),
    ]
    others_colors = [None, "", "#000000", "silver"]
    color_sets = [
        (key, name, rng.choice(others_colors))
        for key, name in enumerate(names, start=1)
    ]
    set_keys = [None, 999, *range(1, 38), *[4] * 10]
    colors = [
        (key, rng.choice([None, "", "a,b", *COLORS[:11]]), rng.choice(set_keys))
        for key in rng.sample(range(100, 900), 260)
    ]
    colors += [(901, "RED", 38), (902, "#f80", 38), (903, "red,#f8", 39)]
    return {"color_sets": color_sets, "colors": colors}


def _generate_chart_tables(rng: random.Random) -> dict[str, list]:
    def generate_color_list() -> str | None:
        joined_colors = ",".join(rng.choices(["", *COLORS], k=rng.randrange(25)))
        return rng.choice(
            [None, ",,", "red,,#F80", "red,#f8", "a, #00ff00", *[joined_colors] * 9]
        )

    charts = [
        {
            "chart_id": chart_id,
            "dashboard_id": rng.choice([None, 0, 1, 1, 2]),
            "chart_name": rng.choice(VALUES),
            "palette_source": rng.choice(["1", "1", "1", "1", "2", None, "1 "]),
            "color_list": generate_color_list(),
            "others_color": rng.choice([None, "", "lightslategray", *COLORS]),
            "color_set_name": rng.choice(
                [None, "", "HOUSE", "set 33", "set 1", *["house"] * 4]
            ),
            "ranking": rng.choice(["1", "1", "2", None]),
            "square_size": rng.choice(SIZES * 8 + BAD_SIZES),
            "per_column": rng.choice(SIZES * 8 + BAD_SIZES),
            "others_label": rng.choice([None, "", "Others", "a", "#COLOR#", "<i>"]),
            "no_data_message": rng.choice([None, "", "<b>Nothing</b>"]),
        }
        for chart_id in range(-2, 45)
    ]
    charts[SKEWED_CHART_ID + 2].update(
        dashboard_id=1,
        palette_source="2",
        color_set_name="house",
        square_size="8",
        per_column="15",
    )

    square_keys = [(SKEWED_CHART_ID, n) for n in range(1, 460)] + [
        (SKEWED_CHART_ID, LARGEST_ID),
        (44, None),
    ]
    for chart_id in [*range(-2, 38), 99]:
        square_keys += [(chart_id, n) for n in range(1, rng.randrange(2, 30))]
        edge_case_ids = [
            None,
            None,
            0,
            -75,
            1,
            2,
            75,
            2**53 + 1,
            LARGEST_ID - 7,
            -LARGEST_ID - 1,
        ]
        square_keys += [(chart_id, n) for n in rng.sample(edge_case_ids, 3)]
    rows = []
    for chart_id, item_id in square_keys:
        created_at = MONDAY + timedelta(hours=rng.randrange(200))
        loaded_at = created_at + timedelta(
            hours=rng.choice([0, 0, 0, 1, 50, 70, 200, -90])
        )
        value = rng.choice(VALUES + ["a"] * 12 if chart_id % 2 else VALUES[:9])
        created_at = rng.choice([None, *[created_at] * 9])
        rows.append((chart_id, item_id, value, rng.choice(URLS), created_at, loaded_at))
    rows += [rows[10]] * 120 + [
        (*row[:5], MONDAY + timedelta(30)) for row in rng.sample(rows, 20)
    ]
    rows += [
        (SKEWED_CHART_ID, 12, f"rival {n}", None, MONDAY, MONDAY + timedelta(n))
        for n in range(50)
    ]
    rng.shuffle(rows)

    target_keys = rng.choices(square_keys, k=150) + [(40, 1), (41, 2), (3, None)]
    edits = [
        (*square_key, rng.choice("IUUDu"))
        for square_key in target_keys + target_keys[:40]
    ]
    edits = [(*edit, MONDAY + timedelta(seconds=rng.randrange(3))) for edit in edits]
    edits += [
        (*square_key, "D", MONDAY + timedelta(1))
        for square_key in square_keys
        if square_key[0] == 5
    ]
    rng.shuffle(edits)
    changes = [
        (key, *edit[:3], rng.choice(VALUES), rng.choice(URLS), edit[3])
        for key, edit in enumerate(edits)
    ]
    return {"charts": charts, "chart_rows": rows, "row_changes": changes + changes[::9]}


def _generate_staging_tables(rng: random.Random) -> dict[str, list]:
    def generate_cells() -> list | None:
        item_id = rng.choice([rng.choice(ID_TEXTS), str(rng.randrange(1, 300))])
        all_cells = [item_id, rng.choice(VALUES), rng.choice(URLS), *["extra"] * 18]
        length = rng.choice([None, 0, 2, 20, 21, *[3] * 20])
        return None if length is None else all_cells[:length]

    def generate_set_name(n_names: int) -> str | None:
        edge_case_names = [
            None,
            "",
            "house",
            "\u00e9" * 50,
            "\u00e9" * 51,
            "\uff5a",
            "\U0001f7e6",
        ]
        return rng.choice(edge_case_names + [f"new {n}" for n in range(n_names)])

    def generate_color() -> str | None:
        return rng.choice([None, "", "#1234567", *COLORS * 2])

    def generate_others_color() -> str | None:
        return rng.choice(["", "#111111", "#111111", "gray", "too long", *[None] * 25])

    positions = [None, *range(-2, 20)]
    uploads = [
        (
            generate_set_name(40),
            rng.choice(positions),
            generate_color(),
            generate_others_color(),
        )
        for _ in range(160)
    ]
    set_keys = [None] * 8 + [3, 120, *range(1000, 1030)]
    color_keys = [None] * 10 + [3, 901, *range(2000, 2030)]
    return {
        "source_rows": [
            (key, rng.choice([1, 1, 1, 2, key]), generate_cells()) for key in range(400)
        ],
        "palette_uploads": [
            (key, *row) for key, row in enumerate(uploads + uploads[::7])
        ],
        "set_inserts": [
            (
                key * 3,
                rng.choice(set_keys),
                generate_set_name(25),
                generate_others_color(),
            )
            for key in range(110)
        ],
        "color_inserts": [
            (
                key,
                rng.choice(color_keys),
                generate_color(),
                rng.choice([*set_keys, 2030, 2031, 2032]),
            )
            for key in range(-5, 110)
        ],
    }


def _generate_business_tables(rng: random.Random) -> dict[str, list]:
    def generate_date() -> object:
        return rng.choice([None, *(MONDAY + timedelta(days=20 * n) for n in range(9))])

    customer_keys = [None, 999, *range(60), *[1] * 30]
    segments = [None, "", "retail", "Retail", *["trade"] * 12]
    return {
        "nation": [(key, f"NATION_{key}") for key in range(25)],
        "customer": [
            (key, None, rng.choice([None, *range(27)]), None, rng.choice(segments))
            for key in range(60)
        ],
        "orders": [
            (
                key,
                rng.choice(customer_keys),
                None,
                1.5,
                generate_date(),
                rng.choice(VALUES[:12]),
            )
            for key in range(-3, 400)
        ],
        "part": [
            (key, None, rng.choice(VALUES)) for key in [*range(-3, 160), LARGEST_ID - 1]
        ],
        "lineitem": [
            {
                "l_orderkey": 1,
                "l_partkey": rng.choice([None, *range(170)]),
                "l_shipdate": generate_date(),
            }
            for _ in range(300)
        ],
        "pages": list(enumerate(URLS)),
        "events": [
            (rng.randrange(-5, 80), None, rng.choice(customer_keys)) for _ in range(150)
        ],
    }
