"""Generate a small test dataset with a high proportion of edge cases.

All data is synthetic, including the usernames, the log lines and the deliberately malformed
payloads.
"""

import json
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

from macroloom import schemas
from macroloom.settings import DEFAULT_SERIES
from tests.helpers import EARLIER, timestamp_at, month

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.FEATURE_DECIMAL: pa.decimal128(38, 18),
}

_EDGE_CASE_IDS = ["dgs10", "UNRATE ", "gdpc1", "物価", "𝒳", "ｚ", "", "it's", "X" * 64]
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5]
_INVALID_NUMBERS = [
    None,
    ".",
    "",
    "NaN",
    "Infinity",
    "1d",
    "1_0",
    "1,000",
    "1e999",
    "5\n",
    "\t5",
    "１２",
]
_VALID_NUMBERS = [
    " 2.5 ",
    "+.5",
    "5.",
    "1e2",
    "2E-1",
    "-0",
    "0",
    "1e-999",
    "2.5",
    "101",
]
_INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "0000-01-01",
]
_BOUNDARY_DATES = ["0001-01-01", "1944-12-31", "1945-01-01", "2025-03-31", "2025-04-01"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    "{} x",
    "{}}",
    "{},{}",
    '{"KEY": [{"a',
    "{}",
]
_MALFORMED_PAYLOADS += [
    f'{{"KEY": {body}}}' for body in ["null", "[]", "{}", '""', "[null]", "[1]"]
]


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    series_keys = sorted({row[1:3] for row in observations})
    requests = _generate_requests(rng, series_keys)
    tables = [
        (schemas.OBSERVATIONS, observations),
        (schemas.CATALOG, _generate_catalog(rng, series_keys)),
        (schemas.STORED_FEATURES, _generate_stored_features(rng)),
        (schemas.SYNC_REQUESTS, requests),
        (
            schemas.API_RESPONSES,
            _add_duplicates(rng, _generate_responses(rng, requests)),
        ),
        (
            schemas.OBSERVATION_FEED,
            _add_duplicates(rng, _generate_feed(rng, observations)),
        ),
        (schemas.STATEMENT_STATS, _add_duplicates(rng, _generate_statement_stats(rng))),
        (
            schemas.DB_ROLES,
            [(1, "ada"), (2, "Ada"), (3, "bo"), (4, "bo"), (5, "cy"), (6, "idle")],
        ),
        (schemas.DB_DATABASES, [(1, "research"), (2, "Research")]),
        (schemas.CONNECTION_LOG, _add_duplicates(rng, _generate_connection_log(rng))),
    ]
    for table, rows in tables:
        rng.shuffle(rows)
        columns = {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(table.columns.items(), zip(*rows))
        }
        pq.write_table(pa.table(columns), folder / f"{table.name}.parquet")


def _add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _choose_usual_or_rare(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_observations(rng):
    """Generate long, correlated panels 1-4 (3 has a pegged rate). The other panels are ragged."""
    common_shocks = [rng.gauss(0, 1) for _ in range(160)]
    rows = [
        (-7, "DGS10", date(2024, 2, 29), None),
        (9, "GDPC1", date(1944, 11, 30), 5.0),
    ]
    rows += [(9, "NROU", date(1945, 6, 1), 4.0)]
    rows += [(1, "LINE", month(n, 2015), 0.1 * n) for n in range(70)]
    for panel in range(1, 8):
        is_long = panel <= 4
        for series_id in [
            *DEFAULT_SERIES[:10],
            *rng.sample([*DEFAULT_SERIES[10:], *_EDGE_CASE_IDS], 7),
        ]:
            shocks = [
                shock + rng.gauss(0, 0.3 if panel < 4 else 3) for shock in common_shocks
            ]
            steps = accumulate(
                shocks, lambda prev, shock: 0.7 * (panel % 2) * prev + shock
            )
            base_level = 100 if series_id in ("CPIAUCSL", "CPILFESL", "INDPRO") else 3
            levels = [round(base_level + level / 10, 3) for level in accumulate(steps)]
            for n, level in enumerate(
                levels if is_long else levels[: rng.randint(1, 50)]
            ):
                if series_id == "USREC":
                    level = _choose_usual_or_rare(
                        rng, float(n // 7 % 3 == 0), [0.5, -0.5, 1.5, 0.51, 2.0, None]
                    )
                month_start = month(n, 2011 if is_long else 1968)
                if series_id in DEFAULT_SERIES[:10] and is_long:
                    value = _choose_usual_or_rare(rng, level, _EDGE_CASE_VALUES, 0.005)
                    is_pegged = (panel, series_id) == (3, "FEDFUNDS")
                    rows.append(
                        (panel, series_id, month_start, 0.25 if is_pegged else value)
                    )
                    continue
                for offset in rng.sample(range(28), rng.choice([0, 1, 1, 1, 3])):
                    value = _choose_usual_or_rare(
                        rng, level and level + offset / 100, _EDGE_CASE_VALUES
                    )
                    rows.append(
                        (panel, series_id, month_start + timedelta(offset), value)
                    )
    return _add_row_ids((*row, EARLIER) for row in rows)


def _generate_catalog(rng, series_keys):
    frequencies = [
        None,
        "Daily",
        "Monthly",
        " QUARTERLY, x",
        "annual",
        "Semiannual",
        "\tAnnual",
    ]
    return _add_row_ids(
        (
            panel,
            series_id,
            f'"{series_id}"\nindex',
            rng.choice(frequencies),
            None,
            "Loaded",
            EARLIER,
        )
        for panel, series_id in [
            *rng.sample(series_keys, len(series_keys) - 9),
            (1, "EMPTY"),
            (50, "DGS10"),
        ]
    )


def _generate_stored_features(rng):
    values = [
        None,
        Decimal("1.000000000000000001"),
        Decimal("-33.25"),
        Decimal(10) ** 19,
    ]
    months_by_panel = {
        1: range(100, 270),
        2: range(130, 400),
        3: range(5),
        5: range(-380, -360),
        60: [9],
    }
    return [
        (
            panel,
            month(n),
            *rng.choices(values, k=7),
            rng.choice([0, 1, None]),
            EARLIER,
            EARLIER,
        )
        for panel, months in months_by_panel.items()
        for n in months
        if rng.random() < 0.9
    ]


def _generate_requests(rng, series_keys):
    requested_keys = [
        *rng.sample(series_keys, 70),
        *((70, series_id) for series_id in DEFAULT_SERIES),
    ]
    requested_keys += rng.choices(requested_keys, k=20)
    return _add_row_ids(rng.sample(requested_keys, len(requested_keys)))


def _generate_responses(rng, requests):
    rows = []
    for panel, series_id in sorted(
        {request[1:] for request in requests} | {(80, "UNASKED")}
    ):
        for endpoint, key in [
            ("series", "seriess"),
            ("series/observations", "observations"),
        ]:
            for _ in range(_choose_usual_or_rare(rng, 1, [0, 2, 3], 0.3)):
                items = (
                    _entries(rng, series_id)
                    if key == "seriess"
                    else _generate_points(rng)
                )
                malformed = [
                    text and text.replace("KEY", key) for text in _MALFORMED_PAYLOADS
                ]
                payload = _choose_usual_or_rare(
                    rng, json.dumps({"count": [1], key: items}), malformed, 0.15
                )
                status = _choose_usual_or_rare(rng, 200, [None, 304, 399, 400, 500])
                fetched_at = timestamp_at(
                    rng.choice([0, 0, 15, 29.999999, 30, 30.000001, 45, 60, 7200])
                )
                rows.append((panel, series_id, endpoint, fetched_at, status, payload))
    return _add_row_ids(rng.sample(rows, len(rows)))


def _entries(rng, series_id):
    entry = {
        "id": _choose_usual_or_rare(
            rng, series_id, [None, "X" * 65, "DGS10", "DGS10", "DGS2", "DGS2"], 0.25
        ),
        "title": _choose_usual_or_rare(
            rng, f"About {series_id}", [None, "", " ", "😀" * 512, "t" * 513], 0.2
        ),
        "frequency": _choose_usual_or_rare(
            rng, "Monthly", [None, "", "f" * 128, "f" * 129]
        ),
    }
    return _choose_usual_or_rare(
        rng, [entry], [[entry, {"id": "SECOND"}], [entry, 5], [{}]]
    )


def _generate_points(rng):
    dates = [month(n, 2023).isoformat() for n in range(rng.randint(0, 20))]
    edge_case_dates = [
        dates[:1],
        ["2031-01-01"] * 2,
        _BOUNDARY_DATES,
        [rng.choice(_INVALID_DATES)],
    ]
    dates += _choose_usual_or_rare(rng, [], edge_case_dates, 0.3)
    values = [*_INVALID_NUMBERS, *_VALID_NUMBERS, 1.25, 7, 1e21, True, [1], {"a": 1}]
    return [
        {
            "date": obs_date,
            "value": _choose_usual_or_rare(rng, str(rng.randint(1, 99)), values, 0.3),
        }
        for obs_date in dates
    ]


def _generate_feed(rng, observations):
    base_rows = [
        (panel, series_id, str(obs_date), obs_value)
        for _, panel, series_id, obs_date, obs_value, _ in rng.sample(observations, 150)
    ]
    base_rows.append((50, "DGS10", "2025-01-31", 1.0))
    base_rows += [(*row[:2], "2025-02-03", 1.0) for row in base_rows[:20]]
    rows = []
    for panel, series_id, obs_date, value in [
        *rng.choices(base_rows, k=600),
        *[base_rows[0]] * 300,
    ]:
        fetched_at = timestamp_at(
            rng.choice([-1, 0, 599, 600, 86399, 86400 * rng.randint(1, 80)])
        )
        rows.append(
            (
                rng.randint(1, 150),
                panel,
                _choose_usual_or_rare(
                    rng,
                    series_id,
                    [None, "", "X" * 65, series_id.lower(), series_id + " "],
                ),
                _choose_usual_or_rare(rng, obs_date, _INVALID_DATES + _BOUNDARY_DATES),
                _choose_usual_or_rare(
                    rng, repr(value), _INVALID_NUMBERS + _VALID_NUMBERS * 2, 0.5
                ),
                fetched_at,
                fetched_at
                + timedelta(seconds=rng.choice([0, 3600, 3600.000001, 86400 * 20])),
            )
        )
    return _add_row_ids(rows)


def _generate_statement_stats(rng):
    queries = [
        None,
        "select 1",
        "SELECT * FROM Research.Monthly_Long a JOIN research.monthly_long b",
        "insert into\n\tobservations select x_from y, from from t, éfrom z -- join join.from c",
        "😀" * 499 + "ab from late_mention",
    ]
    durations = [
        0.0,
        1.005,
        2.675,
        200.005,
        -1.005,
        0.004999,
        1e-7,
        1e18,
        math.nan,
        math.inf,
    ]
    rows = [(5, 1, 1, 1, math.nan, math.inf, 0, 0, 0, "from nothing_timed")]
    for _ in range(150):
        counts = rng.choices(range(50), k=5)
        user = rng.choice([1, 1, 2, 3, 4, 99])
        database = rng.choice([1, 1, 1, 2, 99])
        query = rng.choice(queries)
        rows.append(
            (
                user,
                database,
                *counts[:2],
                *rng.choices(durations, k=2),
                *counts[2:],
                query,
            )
        )
    return rows


def _generate_connection_log(rng):
    messages = ["LOG:  connection authorized: x"] * 5 + [
        "LOG:  disconnection: y\nmore"
    ] * 4
    messages += [
        "ERROR:  disconnection",
        "FATAL:  ",
        "LOG:  Disconnection",
        "LOG: x",
        "log:  x",
    ]
    rows = []
    for _ in range(900):
        logged_at = timestamp_at(
            1800 * rng.randint(0, 150) + rng.choice([0, 0, 0.001, 900])
        )
        timestamp = logged_at.isoformat(" ", "milliseconds")[:23]
        timestamp = _choose_usual_or_rare(
            rng,
            timestamp,
            ["2025-02-30 00:00:00.000", "2025-01-01 24:00:00.000", timestamp[:19]],
        )
        pid = _choose_usual_or_rare(
            rng, "7", ["007", "8", "999999999", "1234567890", ""], 0.4
        )
        user = _choose_usual_or_rare(rng, "ada", ["Ada", "", "[unknown]", "a b"], 0.3)
        app = _choose_usual_or_rare(
            rng, "Desk Client 4", ["", "[unknown]", "x client=y z", "notebook"], 0.3
        )
        message = rng.choice(messages)
        line = f"{timestamp} UTC [{pid}] user={user} db=research app={app} client= {message}"
        rows.append(
            (
                rng.choice("aab"),
                _choose_usual_or_rare(rng, line, [None, "", line[:40], "\t" + line]),
            )
        )
    return _add_row_ids(rows)
