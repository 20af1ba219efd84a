"""Small landing tables of edge-case rows. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

SCHEMAS = {
    "csv_batches": "batch_id bigint, feed string, file_name string, arrived_at timestamp_ntz, header_line string",
    "csv_lines": "line_id bigint, batch_id bigint, line_text string",
    "trips_base": (
        "trip_id bigint, cab_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "ratecodeid int, passenger_count int, trip_distance double, pickup_zone_id bigint, dropoff_zone_id bigint, "
        "payment_type bigint, fare_amount double, tip_amount double, channel string, received_at timestamp_ntz"
    ),
    "trips_changed": (
        "trip_id bigint, ratecodeid double, tpep_dropoff_datetime timestamp_ntz, tpep_pickup_datetime string, "
        "cab_id bigint, passenger_count string, fare_amount double, tip_amount double, surcharge double, "
        "payment_type bigint, trip_distance double, pickup_zone_id bigint, dropoff_zone_id bigint, "
        "replaces_trip_id bigint, driver_note string, received_at timestamp_ntz"
    ),
    "trip_documents": "document_id bigint, load_name string, stored_at timestamp_ntz, body string",
    "expected_columns": "column_name string, column_no int, data_type string, is_required boolean",
    "column_renames": "old_name string, new_name string",
    "payment_types": "payment_type bigint, payment_name string",
    "zones": "zone_id bigint, zone_name string, district string",
}

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

INTS = ["1", "2", "3", "6", "007", "+4", "-0", "99", "2147483647", "-2147483648"]
BIGINTS = [
    "2147483648",
    "9007199254740993",
    "9223372036854775807",
    "-9223372036854775808",
]
DECIMALS = ["9223372036854775808", "1" * 38, "0" * 40 + "5"]
DOUBLES = [
    "2.0",
    "2.7",
    "5.",
    ".5",
    "1e2",
    "30E-1",
    " 2 ",
    "NaN",
    "1" * 39,
    "1e-30",
    "-0.0",
    "50",
    "64.25",
]
INVALID_NUMBERS = [
    "n/a",
    "$9.5",
    "9,5",
    "1e400",
    "Infinity",
    "1d",
    "0x10",
    "\N{ARABIC-INDIC DIGIT TWO}",
    ".",
    "-",
    "\t2",
]
VALID_TIMES = [
    "2024-03-10 01:30:00",
    "2024-03-10 02:30:00",
    "2024-02-29 23:59:59",
    "2023-06-30 23:59:59",
    "2023-07-01 00:00:00",
    "1969-12-31 23:59:59",
    "1582-10-10 00:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]
DATES = ["2024-02-29", "0001-01-01"]
TIMESTAMPS = [
    "2024-03-10T02:30:00",
    "2024-01-01 00:00:00.5",
    "2024-01-01T00:00:00.1234567",
]
INVALID_TIMES = [
    "2023-02-29 00:00:00",
    "0000-01-01 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-1-1 0:0:0",
    " 2024-01-01 00:00:00 ",
    "2024-01-01 00:00:00Z",
    "02/29/2024 10:00:00",
    "13/01/2024 10:00:00",
    "2023-02-30",
    "9999999999",
    "170000000",
]
TEXTS = [
    "app",
    " App ",
    "",
    " ",
    "\t",
    "NULL",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
]
TEXTS += ["Zürich", "🚕", "～", "#1"]

EXTREME_IDS = [-(2**63), 2**63 - 1]
EXTREME_TIMES = [
    datetime(1, 1, 1, 0, 0, 0, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 20, 23, 59, 59, 999_999),
]

NUMBER_POOLS = [
    INTS,
    INTS + BIGINTS,
    BIGINTS + DECIMALS,
    INTS + BIGINTS + DOUBLES,
    INTS + DOUBLES + INVALID_NUMBERS,
]
TIME_POOLS = [
    VALID_TIMES,
    VALID_TIMES,
    VALID_TIMES + DATES + TIMESTAMPS,
    VALID_TIMES + TIMESTAMPS + INVALID_TIMES,
]
OTHER_POOLS = [
    TEXTS,
    TEXTS,
    DATES,
    ["true", "FALSE"],
    [""],
    ["x" * 20_000 + '",' * 3_000, "", "", ""],
]

NUMERIC_COLUMN_NAMES = [
    "trip_id",
    "RatecodeID",
    "passenger_count",
    "fare_amount",
    "surcharge",
    "tip",
    "tip_amount",
    "riders",
]
OTHER_COLUMN_NAMES = [
    "channel",
    "badge",
    "fare.currency",
    "driver_note",
    "Year",
    "duration",
    "memo",
    "is_shared",
]
EDGE_CASE_COLUMN_NAMES = [
    "",
    " padded ",
    "tolls, bridge",
    "Péage",
    'q"uote',
    "it's",
    "back`tick",
    "batch_id",
    "_c0",
    "a|b",
]

COLUMN_RENAMES = [
    ("pickup_ts", "pickup_datetime"),
    ("pickup_datetime", PICKUP),
    ("tariff", "rate_code"),
    ("rate_code", "RatecodeID"),
    ("tip", "tip_amount"),
    ("riders", "passenger_count"),
    ("badge", "memo"),
    ("memo", "remark"),
    ("remark", "memo"),
    ("channel", "channel"),
    ("Péage", "péage"),
    ("it's", 'new "name"'),
]
EXPECTED_COLUMNS = [
    ("trip_id", 1, "bigint", False),
    (PICKUP, 2, "timestamp", True),
    (DROPOFF, 3, "timestamp", True),
    ("RatecodeID", 4, "int", True),
    ("fare_amount", 5, "double", False),
    ("FARE_AMOUNT", 6, "int", False),
    ("channel", 7, "string", False),
    ("fare.currency", 8, "currency", False),
]

JSON_NUMBERS = [
    "1",
    "2",
    "2.0",
    "3e0",
    "2.7",
    '"2"',
    '" 3 "',
    '"NaN"',
    "50",
    "64.5",
    "-0.0",
    "1" + "0" * 20,
    "null",
]
JSON_OTHERS = [
    "true",
    "false",
    '"true"',
    "null",
    "5",
    "[]",
    "{}",
    '[1,2.0,{"a":"],"}]',
    '{"trip_id":7,"b":[{},"}"]}',
]
INVALID_DOCUMENTS = [
    None,
    "",
    " ",
    "[]",
    '[{"a":1}]',
    "7",
    "null",
    '{"a":1',
    '{"a":1} x',
    '{"a":1},{"a":2}',
    '{"a":1}]}',
]
INVALID_DOCUMENTS += ["{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}']


def write_tables(directory: Path, **tables: list) -> str:
    """Write all landing tables as Parquet from tuples or dicts. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def write_edge_case_tables(directory: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    batches, lines = _generate_csv_tables(rng)
    base, changed = _generate_trip_tables(rng)
    return write_tables(
        directory,
        csv_batches=batches,
        csv_lines=lines,
        trips_base=base,
        trips_changed=changed,
        trip_documents=_generate_documents(rng),
        expected_columns=EXPECTED_COLUMNS,
        column_renames=COLUMN_RENAMES,
        payment_types=[(1, "Card"), (2, " Bar "), (9, "Unused")],
        zones=[(1, "Dock", "North"), (2, "Dock", "north"), (3, None, None)],
    )


def _format_csv_line(rng: random.Random, cells: list[str]) -> str:
    def format_cell(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set(',"') or rng.random() < 0.05
            else cell
        )

    return ",".join(map(format_cell, cells))


def _generate_header(rng: random.Random) -> list[str]:
    names = [
        rng.choice([PICKUP] * 8 + ["pickup_ts"]),
        DROPOFF,
        rng.choice(["RatecodeID"] * 8 + ["tariff"]),
        "trip_id",
    ]
    names += rng.choices(
        NUMERIC_COLUMN_NAMES + OTHER_COLUMN_NAMES + EDGE_CASE_COLUMN_NAMES,
        k=rng.randrange(10),
    )
    rng.shuffle(names)
    return [name.upper() if rng.random() < 0.1 else name for name in names]


def _choose_value_pool(rng: random.Random, name: str) -> list[str]:
    if name.lower() in (PICKUP, DROPOFF, "pickup_ts"):
        return rng.choice(TIME_POOLS)
    is_numeric = name.lower() in [
        column.lower() for column in [*NUMERIC_COLUMN_NAMES, "tariff"]
    ]
    return rng.choice(NUMBER_POOLS if is_numeric else OTHER_POOLS + NUMBER_POOLS[:1])


def _generate_csv_tables(rng: random.Random) -> tuple[list, list]:
    csv_files = [
        (None, ["1,2", ""]),
        ("  ", ["a"]),
        (",", ["a,b,c"]),
        (None, []),
        ("\t", ["\t", "x"]),
    ]
    for _ in range(22):
        names = _generate_header(rng)
        header, pools = _format_csv_line(rng, names), [
            _choose_value_pool(rng, name) for name in names
        ]
        data_lines = []
        for _ in range(rng.choice([0, 1, 8, 25, 40])):
            cells = [rng.choice([*pool, ""]) for pool in pools]
            ragged = rng.choice(
                [cells] * 10
                + [cells[: rng.randrange(len(cells))], [*cells, ""], cells + TEXTS]
            )
            data_lines.append(_format_csv_line(rng, ragged))
        extra_lines = ["", "   ", "\t", '""', ",", header, *data_lines[:3]]
        csv_files.append(
            (header, data_lines + rng.sample(extra_lines, rng.choice([0, 0, 4])))
        )
    for header, data_lines in rng.sample(csv_files[5:], 3):
        csv_files += [
            (header, ["", *reversed(data_lines)]),
            (header, data_lines + data_lines[:1]),
        ]

    batches, lines = [], [(999, "line,of,no,batch")]
    for batch_id, (header, data_lines) in zip(
        rng.sample(range(-5, 90), len(csv_files)), csv_files
    ):
        arrived_at = datetime(2024, 1, 10) + timedelta(days=4 * rng.randrange(-6, 4))
        batches.append(
            (
                batch_id,
                rng.choice(["a", "A", "é/="]),
                f"{rng.randrange(6)}.csv",
                arrived_at,
                header,
            )
        )
        lines += [(batch_id, text) for text in data_lines]
    return batches, [(i * 10**9 - 7, *line) for i, line in enumerate(lines)]


def _generate_trip(rng: random.Random) -> dict:
    def choose_nullable(values: list) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    starts = [
        datetime(2024, 3, 10, 1),
        datetime(2024, 11, 3),
        datetime(2023, 12, 31, 22),
        datetime(1969, 12, 31, 22),
    ]
    pickup = rng.choice([*starts, datetime(2024, 2, 15)]) + timedelta(
        seconds=rng.choice([1, 30, 61, 3_600, 7_200]) * rng.randrange(6),
        microseconds=rng.choice([0, 0, 900_000]),
    )
    dropoff = pickup + timedelta(
        seconds=rng.choice(
            [-60, 0, 0.2, 59, 60, 600, 610, 640, 700, 3_600, 86_400, 86_401]
        )
    )
    amounts = [0.0, -0.0, 4.5, 4.5, 12.25, -3.0, 1e9, math.nan, math.inf]
    return {
        "trip_id": rng.choice([7, rng.randrange(-20, 250), rng.randrange(-20, 250)]),
        "cab_id": choose_nullable([0, 0, 0, 1, 2, 3]),
        PICKUP: choose_nullable([pickup]),
        DROPOFF: choose_nullable([dropoff]),
        "ratecodeid": choose_nullable([1, 1, 1, 2, 3, 4, 5, 6, 0, 99]),
        "passenger_count": choose_nullable([0, 1, 2]),
        "trip_distance": choose_nullable([0.0, 1.5, 2.0, 9.75, 1e300, math.nan]),
        "pickup_zone_id": choose_nullable([1, 2, 3, 4]),
        "dropoff_zone_id": choose_nullable([1, 2]),
        "payment_type": choose_nullable([1, 2, 3]),
        "fare_amount": choose_nullable(amounts),
        "tip_amount": choose_nullable(amounts),
        "surcharge": choose_nullable(amounts),
        "channel": choose_nullable(TEXTS),
        "driver_note": choose_nullable(TEXTS),
        "received_at": pickup
        + timedelta(hours=rng.choice([-1, 1, 2, 24, 24.0001, 900])),
    }


def _generate_trip_tables(rng: random.Random) -> tuple[list, list]:
    def redeliver(trip: dict) -> dict:
        return trip | {
            "received_at": trip["received_at"]
            + timedelta(hours=rng.choice([0, 0, -1, 168, 168.0001]))
        }

    base = [_generate_trip(rng) for _ in range(300)]
    changed = [_generate_trip(rng) for _ in range(150)] + [
        redeliver(trip) for trip in rng.sample(base, 80)
    ]
    for trip in changed:
        pickup = trip[PICKUP]
        passengers = trip["passenger_count"]
        values_by_column = {
            PICKUP: (
                pickup and pickup.isoformat(" ", "seconds"),
                VALID_TIMES + INVALID_TIMES + TIMESTAMPS + [""],
            ),
            "ratecodeid": (
                trip["ratecodeid"],
                [2.7, 3e9, -0.0, 2.0**31, -(2.0**31), math.nan, math.inf],
            ),
            "passenger_count": (
                None if passengers is None else str(passengers),
                NUMBER_POOLS[4] + TEXTS,
            ),
            "replaces_trip_id": (
                None,
                [trip["trip_id"], trip["trip_id"] + 1, 7, 9_999, rng.randrange(250)],
            ),
        }
        for name, (default, edge_cases) in values_by_column.items():
            trip[name] = rng.choice(edge_cases) if rng.random() < 0.2 else default
    for rows in (base, changed):
        rows += [redeliver(trip) for trip in rng.sample(rows, 30)]
    for i, (trip_id, time) in enumerate(product(EXTREME_IDS, EXTREME_TIMES)):
        extremes = {
            "trip_id": trip_id,
            "cab_id": trip_id,
            DROPOFF: time,
            "received_at": time,
        }
        base.append(base[i] | extremes | {PICKUP: EXTREME_TIMES[i % 2]})
        changed.append(changed[i] | extremes | {"replaces_trip_id": EXTREME_IDS[0]})
    return base, changed


def _generate_json_value(rng: random.Random, name: str) -> str:
    if name.lower() in (PICKUP, DROPOFF):
        return rng.choice(
            [
                *map(json.dumps, VALID_TIMES * 3 + TIMESTAMPS + INVALID_TIMES[:3]),
                "null",
                "1700000000",
            ]
        )
    if name.lower() in [
        column.lower() for column in [*NUMERIC_COLUMN_NAMES, "tariff", "rate_code"]
    ]:
        return rng.choice([*JSON_NUMBERS * 2, str(rng.randrange(30)), "true", "[2]"])
    return rng.choice(
        JSON_OTHERS
        + [_encode_json_string(rng, text) for text in [*TEXTS, "12", "a\nb"]]
    )


def _encode_json_string(rng: random.Random, text: str) -> str:
    return json.dumps(text, ensure_ascii=rng.random() < 0.5)


def _generate_documents(rng: random.Random) -> list:
    def format_json_object(fields: list[tuple[str, str]]) -> str:
        space = rng.choice(["", "", " ", "\t"])
        members = (
            f"{_encode_json_string(rng, name)}{space}:{space}{value}"
            for name, value in fields
        )
        return (
            f"{space}{{{space}" + f"{space},{space}".join(members) + f"{space}}}{space}"
        )

    bodies = [
        *INVALID_DOCUMENTS,
        "{}",
        "{ }",
        '{"\\u0074rip_id":1}',
        '{"trip_id":1.0}',
        '{"trip_id":10e-1}',
    ]
    for _ in range(200):
        names = [
            name
            for name in [PICKUP, DROPOFF, *NUMERIC_COLUMN_NAMES[:5]]
            if rng.random() < 0.85
        ]
        names += rng.sample(
            [
                *NUMERIC_COLUMN_NAMES[5:],
                "tariff",
                "rate_code",
                *OTHER_COLUMN_NAMES,
                *EDGE_CASE_COLUMN_NAMES,
            ],
            rng.randrange(6),
        )
        fields = [
            (
                name.upper() if rng.random() < 0.1 else name,
                _generate_json_value(rng, name),
            )
            for name in names
        ]
        bodies += [
            format_json_object(rng.sample(fields, len(fields)))
            for _ in range(rng.choice([1, 1, 1, 3]))
        ]
    load_names = ["", "007", "7", "é/=%", "Load", "load", "__HIVE_DEFAULT_PARTITION__"]
    stored_at = datetime(2023, 7, 1)
    rows = [
        (
            rng.choice(load_names),
            stored_at + timedelta(seconds=rng.randrange(-40, 40)),
            text,
        )
        for text in bodies
    ]
    rows.append(("only junk", datetime(2020, 1, 1), "["))
    keyed_rows = [
        (document_id, *row)
        for document_id, row in zip(rng.sample(range(-50, 5_000), len(rows)), rows)
    ]
    return keyed_rows + [
        (doc_id, "edges", time, f'{{"{doc_id}":1}}')
        for doc_id, time in zip(EXTREME_IDS, reversed(EXTREME_TIMES))
    ]
