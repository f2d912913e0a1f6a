"""Generators for small test feeds. All names, numbers and malformed values are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tollbook.rules import SOURCE_SYSTEMS
from tollbook.schemas import FEED_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_START = datetime(2024, 11, 4)

_EDGE_CASE_PHONES = [
    None,
    "",
    "n/a",
    "0000000000",
    "0027900000001",
    "900000001.0",
    "９０００００００１",
    "12",
]
_FIRST_NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "Ána",
    "Ana📱",
    "An📱",
    "Bo",
    "B",
    "NA",
    "",
    "  ",
    None,
    'Di "D"',
    "a\nb",
]
_LAST_NAMES = [
    "Vek",
    " VEK",
    "Veka",
    "Lundqvist-Rath",
    "Lundqvist-Rat",
    "",
    None,
    "📱" * 100,
    "x" * 101,
    "yz" * 900,
]
_BIRTH_DATES = [
    "01 01 1900",
    "1 1 1900",
    "29 02 2004",
    "7 3 1989",
    "01 01 2030",
    "01 01 0001",
    "31 02 1990",
    "",
    None,
]
_ACTIVATION_DATES = [
    "04 11 2024",
    "4 11 2024",
    "30 12 2024",
    "15 01 2025",
    "01 06 2020",
    " 04 11 2024",
    "04/11/2024",
    None,
]
_REGIONS = [
    "Port",
    "port ",
    "Portstad",
    "Rêve",
    "RÊVE",
    "Hill, East",
    "",
    None,
    "r" * 51,
    "\ufffd",
    "𝒜",
]
_TIME_FORMATS = [
    "%d/%m/%Y %H:%M:%S",
    "%d %m %Y %H:%M",
    "%Y-%m-%d %H:%M:%S",
    " %d/%m/%Y %H:%M ",
    "%Y-%m-%d",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "####",
    "12/27/2024 00:24",
    "01/01/1970 00:00:00",
    "19/01/2038 03:14:07",
    "5/11/2024 24:00",
]
_TYPE_IDS = [
    "1",
    "1",
    "2",
    "3",
    "03",
    "3.0",
    " 4 ",
    "4",
    "5",
    "6",
    "1e1",
    "99",
    "3.5",
    "2147483648",
    "",
    None,
]
_AMOUNTS = [
    "0.80",
    "5",
    "9.99",
    "10.00",
    "15.0025",
    "29.995",
    "30",
    "-15.00",
    "12,50",
    "-40,5",
    ".5",
    "1.25E+01",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "NaN",
    "inf",
    "R5.00",
    "1,249.00",
    "99999999.995",
    "99999999999999.9999",
    "1e14",
    "0.00005",
]

_USAGE_TYPES = [
    ("1", "Home Call"),
    ("2", "SMS callback"),
    ("3.0", "sms"),
    ("4", "Video Call"),
    ("04", "Video Session"),
    ("5", None),
    ("6", "Data"),
    ("6", "Data"),
    (None, "Unassigned call"),
    ("tbd", "Trial SMS"),
]

_SUBSCRIBER_FILES = {
    "subscribers_a_1.csv": [
        "\N{BYTE ORDER MARK} Cell Number ;First  Name;Last-Name;Location;Birthday;SIM Activation Date:;Cell",
        '27900000001;" Ana; jr ";"V""ek";Port;7 3 1989;04 11 2024;999',
        "",
        "0900000002;NA",
        "0900000003;a;b;c;d;e;f;one too many",
        ";;;;;;",
    ],
    "subscribers_a_0 é+%.csv": [
        '"Cell #";name;City',
        "900000002;lower case is no match;Hill\r",
    ],
    "subscribers_b.csv": [
        "Activate;Name;City;Cell;Date;Surname",
        "01 01 2025;Bo;Rêve;900000001;;Vek",
        " ",
    ],
    "subscribers_c_empty.csv": ["CellNo;FirstName"],
    "_notes.txt": ["a;A;a - b;(R);²", "1;2;3;4;5;6"],
}
_USAGE_FILES = {
    "plain.csv": [
        "MSISDN;USAGE_EVENT_DATE_TIME;USAGE_EVENT_TYPE_ID;USAGE_EVENT_REVENUE",
        "900000001;03/02/2025 10:00;1;20.00",
        "900000001;03/02/2025 10:00;1;20.00",
        "900000002;04/02/2025;3;12,50",
        "900000002",
        "900000002;04/02/2025;3;1;",
        f'900000002;04/02/2025;3;"{"a;" * 20000}"',
    ],
    "commas.csv": [
        '"Usage Event Revenue; net",b_msisdn,MSISDN,usage event type id,Usage Event Date/Time',
        '"35",0900000002,x,"3",2025-02-10',
        '"1,5","",,,',
    ],
    "shared column.csv": [
        "msisdn_usage_event_type_id;usage_event_revenue;usage_event_date_time",
        "1;2;3",
        "",
    ],
    "pipes.csv": [
        "MSISDN|USAGE_EVENT_DATE_TIME|USAGE_EVENT_TYPE_ID|USAGE_EVENT_REVENUE",
        "1|2|3|4",
    ],
    "blank header.csv": ["", "1;2"],
    "sub/folder.csv": [
        "msisdn;usage_event_type_id;usage_event_revenue;usage_event_date_time",
        ";;50;2025-02-03",
    ],
}
_LOOKUP_FILES = {
    "types.csv": [
        "No;Label",
        "1;Call",
        '3.0;"sms; rated"',
        "4;NA",
        " 5 ",
        "x;y",
        "1;2;3",
    ],
    "three.csv": ["a;b;c", "1;SMS;", "1;2;3;4"],
}


def write_feeds(output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every feed as Parquet and return the directory path. Feeds not listed in ``rows`` are written empty."""
    for feed, ddl in FEED_SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(feed, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{feed}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for each feed with frequent ties, nulls, duplicates, hot keys and boundary values."""
    rng = random.Random(seed)
    feeds = {
        source.feed: _generate_subscribers(rng, list(source.columns.values()))
        for source in SOURCE_SYSTEMS
    }
    return {
        **feeds,
        "usage_records": _generate_usage(rng),
        "usage_types": _USAGE_TYPES,
        "subscriber_lines": _build_line_rows(_SUBSCRIBER_FILES),
        "usage_lines": _build_line_rows(_USAGE_FILES),
        "lookup_lines": _build_line_rows(_LOOKUP_FILES),
        "match_reviews": _generate_reviews(rng),
    }


def _generate_phone(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_PHONES)
    suffix = 1 if rng.random() < 0.3 else rng.randrange(90)
    return rng.choice(["27{}", "{}", "0{}", "+27 {} "]).format(900_000_000 + suffix)


def _generate_subscribers(rng: random.Random, columns: list[str]) -> list[tuple]:
    choices = {
        "first_name": _FIRST_NAMES,
        "last_name": _LAST_NAMES,
        "date_of_birth": _BIRTH_DATES,
        "sim_activation_date": _ACTIVATION_DATES,
        "region": _REGIONS,
    }
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5, 80), 60)]
    return [
        (
            unique_id,
            *[
                (
                    rng.choice(choices[column])
                    if column in choices
                    else _generate_phone(rng)
                )
                for column in columns
            ],
            rng.choice(
                [
                    date(2024, 11, 4),
                    date(2024, 12, 29),
                    date(2025, 1, 1),
                    date(2025, 1, 20),
                ]
            ),
        )
        for unique_id in ids
    ]


def _generate_usage(rng: random.Random) -> list[tuple]:
    rows = []
    for record_id in range(-100, 3000, 2):
        midnight_offset = timedelta(
            minutes=30 * rng.randrange(-2, 3), seconds=rng.randrange(2)
        )
        event_ts = _START + timedelta(days=rng.randrange(91)) + midnight_offset
        event = (
            _generate_phone(rng),
            (
                rng.choice(_EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.06
                else event_ts.strftime(rng.choice(_TIME_FORMATS))
            ),
            rng.choice(_TYPE_IDS),
            rng.choice(_EDGE_CASE_AMOUNTS if rng.random() < 0.06 else _AMOUNTS),
        )
        if rows and rng.random() < 0.1:
            event = rng.choice(rows)[1:5]
        received_at = datetime.combine(event_ts.date(), _START.time()) + timedelta(
            days=rng.choice([1, 1, 1, 4, 40])
        )
        rows += [
            (record_id, *event, f"usage_{received_at:%m%d}.csv", received_at)
        ] * rng.choice([1, 1, 1, 1, 3])
    resent = [
        (10_000 + offset, *row[1:5], "resent.csv", datetime(2025, 1, 1))
        for offset, row in enumerate(rows[:9])
    ]
    return rng.sample(rows + resent, len(rows) + len(resent))


def _build_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Return one row per file line in reverse order, with non-contiguous line numbers that start below 1."""
    return [
        (name, 3 * index - 2, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ][::-1]


def _generate_reviews(rng: random.Random) -> list[tuple]:
    return [
        (
            review_id,
            *[
                key_part
                for _side in range(2)
                for key_part in (rng.choice("ABC"), rng.randrange(80))
            ],
            rng.choice([None, date(2025, 1, 31), date(2025, 1, 31), date(2025, 2, 1)]),
            rng.choice([None, True, True, False, False]),
        )
        for review_id in range(200)
    ]
