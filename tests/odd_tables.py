"""Generate a small dataset of edge-case rows. All IDs, notes and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

N_DAYS = 1913
FIRST_DAY = date(2011, 1, 29)

ITEMS = ["tea", "Tea", " tea ", 'say "hi", then\nleave', "größe\\1", "NA", "", None]
STORES = ["S1", "s1", "S2 ", "#3", None]

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "text": pa.string(),
    "flag": pa.bool_(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
}
_ID_SCHEMA = (
    "id text, item_id text, dept_id text, cat_id text, store_id text, state_id text"
)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write every job input table as Parquet, with rows in random order."""
    rng = random.Random(seed)
    day_columns = ", ".join(f"d_{day} long" for day in range(1, N_DAYS + 1))
    lines_schema = "line_id long, file_name text, line text"
    tables = {
        "sales_wide": (f"line_no long, {_ID_SCHEMA}, {day_columns}", _history(rng)),
        "retail_calendar": (
            "date date, wm_yr_wk long, weekday text, d text, event_name text",
            _make_calendar(),
        ),
        "sell_prices": (
            "store_id text, item_id text, wm_yr_wk long, sell_price double",
            _make_prices(rng),
        ),
        "daily_sales": (
            f"report_id long, {_ID_SCHEMA}, date date, sales long, revenue double, on_promo flag, note text,"
            " received_at time",
            _make_reports(rng),
        ),
        "price_csv_lines": (lines_schema, _number_lines(PRICE_FILES)),
        "sales_csv_lines": (lines_schema, _number_lines(SALES_FILES)),
        "feature_definitions": (
            "definition_id long, list_id long, feature_name text, kind text, value_column text, group_column text,"
            " date_column text, window_size int",
            _make_definitions(rng),
        ),
        "feature_saves": (
            "save_id long, identifier text, filename text, creation_timestamp time",
            _make_saves(rng),
        ),
        "feature_files": (
            "filename text, size_bytes long, modified_at time",
            [
                (f"f{n}", rng.choice([0, None, 5, 2**40]), _random_timestamp(rng))
                for n in range(5, 50)
            ],
        ),
        "feature_requests": (
            "request_id long, identifier text, force_calculation flag, requested_at time",
            [
                (
                    n,
                    rng.choice([*IDENTIFIERS, "PLAIN", "new"]),
                    _random_flag(rng),
                    _random_timestamp(rng),
                )
                for n in range(90)
            ],
        ),
        "run_timings": (
            "run_id long, feature_label text, time double, method text, data_length long",
            _make_timings(rng),
        ),
        "events": (
            "event_id long, ts time, user_id long, event_type text, value double",
            _make_events(rng),
        ),
    }
    for name, (columns, rows) in tables.items():
        rng.shuffle(rows)
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, columns.split(","))
            ]
        )
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            folder / f"{name}.parquet",
        )


def _random_flag(rng: random.Random) -> bool | None:
    return rng.choice([True, False, None])


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps so that ties are common."""
    return datetime(2016, 5, 1) + timedelta(hours=12 * rng.randrange(8))


def _history(rng: random.Random) -> list[tuple]:
    def make_sales(amplitude: int, base: int = 0) -> list[int | None]:
        return [
            (
                None
                if rng.random() < 0.002
                else base + rng.randint(-1, amplitude + day % 7)
            )
            for day in range(N_DAYS)
        ]

    rows = [
        (
            7 * n - 20,
            f"series {n % 7}",
            item,
            rng.choice(["D1", "D2", None]),
            "C",
            STORES[n % 5],
            "ST",
            *make_sales(n + 1),
        )
        for n, item in enumerate([*ITEMS, "tea", "tea"])
    ]
    return rows + [
        (100, "blank", "blank", "blank", None, "S9", None, *[None] * N_DAYS),
        (101, "steady", "steady", "steady", "C", "S1", "ST", *[3] * N_DAYS),
        (102, "ramp", "ramp", "ramp", "C", "S1", "ST", *range(N_DAYS)),
        (103, "unsold", "unsold", "unsold", "C", "s1", "ST", *[0] * N_DAYS),
        (2**40, "bulk", "bulk", "bulk", "C", "S8", "ST", *make_sales(900, base=10**6)),
    ]


def _make_calendar() -> list[tuple]:
    events = {0: 'Fair, "big"', 1: "", 2: "NULL", 3: " Fête "}
    days = ((day, FIRST_DAY + timedelta(day)) for day in range(2140) if day % 53 != 9)
    return [
        (
            calendar_date,
            11101 + day // 7,
            None if day % 31 == 0 else f"{calendar_date:%A}",
            f"d_{day % 5}",
            events.get(day % 17),
        )
        for day, calendar_date in days
    ]


def _make_prices(rng: random.Random) -> list[tuple]:
    edge_case_prices = [None, nan, inf, -inf, 0.0, -2.0, 1e-7, 1e22]
    rows = [
        (
            store,
            item,
            week,
            (
                rng.choice(edge_case_prices)
                if rng.random() < 0.1
                else rng.choice([1.5, 2.0, 2.0, 2.25])
            ),
        )
        for item in [*ITEMS[:-1], "never sold"]
        for store in STORES[:-1]
        for week in [*range(11101, 11420), 10**17]
        if rng.random() < 0.5
    ]
    return rows + rng.sample(rows, 100)


def _make_reports(rng: random.Random) -> list[tuple]:
    notes = [
        None,
        None,
        "",
        "NA",
        "null",
        "é",
        "é",
        "Late ",
        "late",
        "two\nlines",
        "x" * 20_000,
    ]
    rows = []
    for report_id in rng.sample(range(-500, 10**15), 2600):
        series = 0 if rng.random() < 0.35 else rng.randrange(16)
        sale_date = date(2016, 9, 10) + timedelta(rng.randrange(70))
        is_edge_case = sale_date < date(2016, 9, 25) and rng.random() < 0.1
        item = ITEMS[series % 8]
        store = rng.choice(STORES) if rng.random() < 0.05 else STORES[series % 5]
        sales = None if is_edge_case else rng.randint(-1, 9)
        # Limit outliers to later dates: in the middle of a short trend window, they would leave
        # only floating-point noise to compare between the two engines.
        if sale_date > date(2016, 10, 5) and rng.random() < 0.02:
            sales = rng.choice([-(10**12), 10**15])
        revenue = (
            rng.choice([None, nan, inf, -inf, 1e18])
            if is_edge_case and series % 5 < 2
            else rng.random() * 50
        )
        received_at = datetime(
            sale_date.year, sale_date.month, sale_date.day
        ) + timedelta(days=rng.choice([-1, 1, 1, 7, 8, 30]))
        received_at += timedelta(microseconds=rng.choice([0, 0, 120, 86_399_999_999]))
        ids = (
            f"series {series}",
            item,
            rng.choice(["D1", "D2", None]),
            "C",
            store,
            None,
        )
        rows.append(
            (
                report_id,
                *ids,
                sale_date,
                sales,
                revenue,
                _random_flag(rng),
                rng.choice(notes),
                received_at,
            )
        )
    singleton_report = (
        -1000,
        "lone",
        "lone",
        None,
        None,
        "lone",
        None,
        date(2016, 3, 12),
        None,
        None,
        None,
        None,
    )
    return [
        *rows,
        *rng.sample(rows, 60),
        *[rows[0]] * 300,
        (*singleton_report, datetime(2016, 3, 13, 2, 30)),
    ]


PRICE_FILES = {
    "plain.csv": [
        "store_id,item_id,wm_yr_wk,sell_price",
        "S1,tea,11101,9.5",
        '"S1","tea","11101","NaN"',
        "",
        'S1,"a ""b"", c",007,-3',
        " S1,tea ,999999999999999999,0.0",
        "S1,tea,1000000000000000000,1",
        "S1,tea,11102,1.",
        "S1,tea,11102,1e3",
        "S1,tea,11102, 1",
        "S1,tea,١٢,1",
        "NA,tea,x,1",
        '"",tea,11102,1',
        "S1,tea,11102",
        "S1,tea,11102,1,",
        'S1,"tea,11102,1',
        'S1,te"a,11102,1',
        'S1,"tea"x,11102,1',
        " ",
        ",,,",
        "store_id,item_id,wm_yr_wk,sell_price",
    ],
    "reordered.csv": [
        'remark,"sell_price",wm_yr_wk,item_id,store_id',
        '"' + 'a,""' * 20_000 + '",4,11103,Tea,s1',
    ],
    "no price.csv": ["item_id,store_id,wm_yr_wk", "tea,s1,11104"],
    "no key.csv": ["Store_id,item_id,wm_yr_wk,sell_price", "S1,tea,11105,1"],
    "header only.csv": ["store_id,item_id,wm_yr_wk,sell_price"],
    "empty header.csv": ["", "store_id,item_id,wm_yr_wk,sell_price", "S1"],
    "broken header.csv": ['store_id,"item_id,wm_yr_wk', "S1,tea,11106"],
}

SALES_FILES = {
    "plain.csv": [
        "id,item_id,brand_id,store_id,d_1,d_2,d_123456,d_x",
        "a,tea,b,S1,1,-2,text,text",
        "a,tea,b,S1,1,-2,text,text",
        '"b,""c""",NA,b,,N/A,"007",,',
        "",
        "null,tea,b,S1,1,2,,",
        "c,tea,b,S1,1.0,2,,",
        "c,tea,b,S1,+1,2,,",
        "c,tea,b,S1,1,2,",
        'c,"tea,b,S1,1,2,,',
    ],
    "repeated.csv": ["d_99999,id,d_0,id,d_0", "1,first,2,second,text"],
    "no days.csv": ["id,item_id", "a,tea"],
    "no id.csv": ["item_id,d_1", "tea,1"],
}


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(3 * i, *line) for i, line in enumerate(lines)]


def _make_definitions(rng: random.Random) -> list[tuple]:
    columns = ["sales", "sales", "revenue", "Sales", "a", "b", "c", "d", None]
    rows = [
        (
            2 * i,
            rng.choice([1, 1, 2, 3, 4, 5]),
            rng.choice(["a", "b", "c", "d", "e ", "sales" if i > 80 else "f"]),
            rng.choice(["rolling_avg", "group_avg", "daily_trend", "custom", "other"]),
            rng.choice(columns),
            rng.choice(["store_id", "item_id", "state_id", "a", "e", None]),
            rng.choice(["date", "date", "b", None]),
            rng.choice([None, -1, 0, 1, 2, 13, 2**31 - 1]),
        )
        for i in range(160)
    ]
    dependency_chain = [
        (
            1000 + n,
            9,
            f"x{n + 1}",
            "custom",
            f"x{n}" if n else "sales",
            None,
            None,
            None,
        )
        for n in range(37)
    ]
    return rows + dependency_chain


def _make_identifier(first_input: dict, **extra_fields: object) -> str:
    return json.dumps(
        {"inputs": [first_input, {"source_feature_name": "second"}], **extra_fields}
    )


_STATISTICS_JSON = json.dumps({"mean": 1.5, "n_rows": 2**33, "std": nan})
_WINDOW_PARAMETERS = [
    {"param_name": name, "param_value": size}
    for name, size in (("lag", 1), ("window", 7.0), ("window", 9))
]

IDENTIFIERS = [
    _make_identifier(
        {"source_feature_name": "größe", "source_identifier": _STATISTICS_JSON},
        name="r",
        parameters=_WINDOW_PARAMETERS,
    ),
    _make_identifier(
        {
            "feature_to_average_name": "sales",
            "feature_to_average_identifier": "{",
            "feature_to_group_by_name": "id",
        },
        name=None,
        label="g",
        parameters="none",
    ),
    _make_identifier(
        {
            "source_feature_name": None,
            "source_feature_name_for_trend": "sales",
            "source_feature_name_to_group": "store_id",
            "data_identifier_feature_for_trend": json.dumps(
                {"mean": nan, "n_rows": "many"}
            ),
        },
        parameters=[3, {"param_name": "window", "param_value": 2**40}],
    ),
    '{"name": "bare", "inputs": []}',
    '{"name":"bare","inputs":[]}',
    '{"name": "trailing"} text',
    "{'name': 'single quotes'}",
    '{"name": "cut off", "inputs": [',
    '[{"name": "in a list"}]',
    "plain",
    "",
]


def _make_saves(rng: random.Random) -> list[tuple]:
    rows = [
        (
            n,
            IDENTIFIERS[n % 11 if n % 3 else 0],
            f"f{rng.randrange(40)}",
            _random_timestamp(rng),
        )
        for n in range(60)
    ]
    return rows + rng.sample(rows, 10)


def _make_timings(rng: random.Random) -> list[tuple]:
    durations = [None, nan, 0.0, 0.0, 0.5, 8.0]
    methods = ["calculated", "loaded", "Loaded"]
    rows = [
        (
            rng.randrange(4),
            rng.choice("abcdA"),
            rng.choice(durations),
            rng.choice(methods),
            rng.choice([None, 5]),
        )
        for _ in range(60)
    ]
    return rows + [(9, "z", None, method, None) for method in ("skipped", "Skipped")]


def _make_events(rng: random.Random) -> list[tuple]:
    def random_event_time() -> datetime | None:
        return (
            None
            if rng.random() < 0.05
            else datetime(2024, 1, 1) + timedelta(hours=rng.randrange(2400))
        )

    def random_value() -> float | None:
        return (
            rng.choice([None, nan, inf, -inf]) if rng.random() < 0.03 else rng.random()
        )

    user_ids = [*range(9), None]
    event_types = ["a", "A", None]
    rows = [
        (
            n // 2,
            random_event_time(),
            rng.choice(user_ids),
            rng.choice(event_types),
            random_value(),
        )
        for n in range(400)
    ]
    return rows + rng.sample(rows, 20)
