"""The smallest generated tables plus synthetic edge-case rows that push the limits of their column types."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from raincheck.sources.tables import INPUT_SCHEMAS
from tests.tiny_city import make_business_line, make_review_line

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

_DAY = "2020-06-15"
_REVIEW = {"user_id": "odd-user", "business_id": "odd-1", "stars": 3.0, "date": _DAY}
_RESTAURANT = {
    "city": "Reno",
    "state": "NV",
    "categories": "Food",
    "latitude": 39.5,
    "longitude": -119.8,
}
_READINGS = [
    "1e1",
    "+.5",
    "5.",
    "-0",
    "1e999",
    "Infinity",
    "0x10",
    "1,5",
    '4"',
    "7\n",
    f"{WIDE_SPACE}8\xa0",
    "٣",
    "t",
]
_REVIEW_DATES = [
    f"{_DAY}\n",
    f" {_DAY}",
    f"{_DAY} 24:00:00",
    f"{_DAY} 10:00:60",
    f"{_DAY}T10:00:00Z",
    "2020-6-15",
    "2021-02-29",
    "0000-01-01",
    "1500-03-01",
    "2020-03-08 02:30:00",
    "9999-12-31",
]
_CATEGORIES = [
    '["Food", 1]',
    '["Food", null]',
    '["Food"] x',
    ' ["Food" , "a\\"b"] ',
    '[["Food"]]',
    "food,,FOOD , Food",
]

_ROWS = {
    "reviews": [
        *(
            {**_REVIEW, "review_id": f"date-{n}", "date": date}
            for n, date in enumerate(_REVIEW_DATES)
        ),
        *(
            {**_REVIEW, "review_id": "stars", "stars": stars}
            for stars in (nan, inf, -inf, -7.25, 4.0)
        ),
        *({**_REVIEW, "review_id": "zeros", "stars": stars} for stars in (0.0, -0.0)),
        *(
            {**_REVIEW, "review_id": "texts", "text": text}
            for text in (None, "", 'a "b"\n\\')
        ),
        {**_REVIEW, "review_id": "", "user_id": "", "business_id": ""},
        {**_REVIEW, "review_id": "moved", "business_id": "nowhere"},
        {**_REVIEW, "review_id": "moved"},
        {
            **_REVIEW,
            "review_id": "on-time",
            "received_at": datetime(2020, 6, 22, 23, 59),
        },
        {**_REVIEW, "review_id": "late", "received_at": datetime(2020, 6, 23)},
        {},
    ],
    "businesses": [
        {
            **_RESTAURANT,
            "business_id": "odd-1",
            "name": "寿司 🍣" * 9000,
            "stars": nan,
            "latitude": inf,
        },
        {
            **_RESTAURANT,
            "business_id": "",
            "city": f"{WIDE_SPACE}RENO\n",
            "name": "",
            "longitude": nan,
        },
        {**_RESTAURANT, "business_id": "odd-2", "city": "Renó"},
        {**_RESTAURANT, "business_id": "odd-2"},
        *(
            {**_RESTAURANT, "business_id": f"list-{n}", "categories": text}
            for n, text in enumerate(_CATEGORIES)
        ),
        {"business_id": "east", "name": "Edge", "latitude": 0.0, "longitude": 179.9999},
        {
            "business_id": "west",
            "name": " edge",
            "latitude": 0.0,
            "longitude": -179.9999,
        },
        {},
    ],
    "reviewers": [
        *({"user_id": "odd-user", "name": name} for name in ("🍣", "ａ ", WIDE_SPACE)),
        {"user_id": ""},
        {},
    ],
    "stations": [
        {"station_id": "twin-b", "latitude": 0.1, "longitude": -180.0},
        {"station_id": "twin-a", "latitude": 0.1, "longitude": -180.0},
        {"station_id": "", "latitude": nan, "longitude": 0.0},
    ],
    "review_lines": [
        {"file_name": "odd.jsonl", "line": line}
        for line in (
            make_review_line("new", "new-user", "odd-1", 2, _DAY),
            make_review_line("new", "other-user", "odd-1", 5, _DAY),
            make_review_line("moved", "odd-user", "odd-1", 1, "2020-07-01"),
            WIDE_SPACE,
            make_review_line(7, "u", "odd-1", 2, _DAY),
            make_review_line("twice", "u", "odd-1", 2, _DAY) * 2,
            make_review_line("quoted", "u", "odd-1", "NaN", _DAY),
            "[{}]",
            "null",
            "{}",
        )
    ]
    + [{"file_name": "blank.jsonl", "line": ""}],
    "business_lines": [
        {"file_name": "odd.jsonl", "line": line}
        for line in (
            make_business_line("odd-2", latitude=39.5, longitude=-119.8),
            make_business_line("odd-1", ["Food", ""]),
            make_business_line("odd-1", "Plumbing"),
            make_business_line("mixed", ["Food", None]),
            make_business_line("none", []),
            make_business_line("huge", review_count=2**63),
            make_business_line("fraction", review_count=2.0),
        )
    ]
    + [{"file_name": "blank.jsonl", "line": " "}],
    "weather_lines": [
        {"file_name": "odd.csv", "station_id": "", "line": line}
        for line in (
            'max," date ",min,max',
            '"1""",20200602,"",9',
            "50,20200603",
            "1,20200604,2,3,",
            ",20300101,,",
            " ",
        )
    ]
    + [
        {"file_name": "headless.csv", "line": line}
        for line in ("", "date,precipitation")
    ],
}
_ROWS["regular_reviews"] = _ROWS["reviews"]
for _table in (
    name for name in INPUT_SCHEMAS if name.endswith(("temperature", "precipitation"))
):
    _ROWS[_table] = [
        {
            "station_id": "",
            "date": f"\t202006{day:02d}\r\n",
            "min": text,
            "max": text,
            "precipitation": text,
        }
        for day, text in enumerate(_READINGS, 3)
    ] + [
        {"station_id": "", "date": date}
        for date in ("2020061", "202006150", "00000101", "+2020615", None)
    ]


def write(base_dir, output_dir):
    """Write the tables. Synthetic rows get negative, non-contiguous line numbers so they take precedence."""
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{base_dir}/{name}.parquet")
        extra_rows = [
            {**row, "line_no": -(10**15) + 1000 * index}
            for index, row in enumerate(_ROWS[name])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
