"""Small synthetic tables, sampled from boundary and out-of-range values for every query."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cityflow.sources import catalog
from tests import payloads
from tests.support import at, create_arrow_table_from_spec

_EDGE_CASE_NAMES = ["Ashby", "ashby", "Ashby ", "Éry", "Ａ", "🚲", ""]
_BAD_MONTHS = ["2025-13", "2025-1", "2025-11\n"]
_LATITUDES = [
    None,
    0.0,
    51.0,
    52.0,
    52.01,
    *(51.5 + step * 0.0007 for step in range(6)),
]
_LONGITUDES = [None, -1.0, 0.5, -0.0, 0.0, -0.0001, 0.0012, -0.0019]


def _timestamp_range(start: str, step: timedelta, count: int) -> list[datetime]:
    return [at(start) + step * index for index in range(count)]


_LOAD_TIMES = [
    at("2025-11-30T23:59:59.999999"),
    at("2025-12-01"),
    at("2026-02-01"),
    at("2026-03-07"),
    at("2026-03-09"),
]
_HOURS = [
    *_timestamp_range("2026-02-21T18:00", timedelta(hours=1), 40),
    *_timestamp_range("2026-02-28T23:00", timedelta(minutes=20), 8),
]

_TIMES = [f"{hour:%Y-%m-%dT%H:%M}" for hour in _HOURS[:4]]
_FEED_PAYLOADS = [
    ("weather", payloads.weather(_TIMES, temperature_2m=[-50, 60.0, None, 60.1])),
    ("weather", payloads.weather(_TIMES[::-1] * 2, humidity=None)),
    ("weather", payloads.weather(_TIMES, weathercode=[1])),
    ("air_quality", payloads.air(_TIMES, pm2_5=[0, 25.1, 10_000, 3.3, -1])),
    ("air_quality", payloads.air(_TIMES, ozone=None)),
    (
        "news",
        {
            "articles": [
                payloads.article(),
                payloads.article(title="", author=None),
                None,
            ]
        },
    ),
    ("countries", [payloads.country(), {"flag": "🚲"}]),
    (
        "bikepoints",
        [payloads.station(("NbBikes", 4), id="Ashby0"), payloads.station(id="Éry1")],
    ),
    (
        "bank_holidays",
        {"version": "2", "scotland": {"events": [payloads.holiday(notes=None)]}},
    ),
    (
        "crime",
        [
            payloads.incident(crime_id, outcome)
            for crime_id in (0, 1, 2)
            for outcome in (None, "")
        ],
    ),
    ("crime", [payloads.incident(3, month=None, context=None), 5]),
]
_RESPONSES = {
    "batch_id": lambda index: index,
    "feed": lambda index: _FEED_PAYLOADS[index % len(_FEED_PAYLOADS)][0],
    "payload": lambda index: json.dumps(_FEED_PAYLOADS[index % len(_FEED_PAYLOADS)][1])[
        : 10**4 * (index % 9)
    ],
    "location_city": [None, *_EDGE_CASE_NAMES[:4]],
    "location_id": [None, -1, 0, 2**40],
    "http_status": [None, 404, *[200] * 8],
}

# Per table: the row count and, for each column, candidate values or a function of the row index.
_TABLE_GENERATORS: dict[
    str, tuple[int, dict[str, Sequence | Callable[[int], object]]]
] = {
    catalog.FEED_RESPONSES.name: (110, _RESPONSES),
    catalog.ARCHIVE_RESPONSES.name: (110, _RESPONSES),
    catalog.RAW_WEATHER.name: (
        400,
        {
            "location_city": _EDGE_CASE_NAMES[:4],
            "forecast_date": _HOURS,
            "temperature_2m": [None, -99.9, -50.0, -0.1, 0.2, 3.1, 7.45, 60.0, 60.1],
            "windspeed_10m": [None, -1.0, 0.0, 2.675, 11.0, 300.0, 999.9],
            "weathercode": [None, 0, 1, 2, 3, 45, 50, 51, 95],
            "_source": ["open-meteo", "open-meteo-archive"],
        },
    ),
    catalog.RAW_AIR_QUALITY.name: (
        1500,
        {
            "location_id": [-1, 0, 2**40],
            "location_city": _EDGE_CASE_NAMES[1:5],
            "parameter": ["pm10", "pm25", "pm25", "no2", "o3", "PM25"],
            "value": [None, -1.0, 0.0, 3.3, 25.0, 25.1, 80.0, 10_000.0, 99_999.0],
            "measured_at": _HOURS,
        },
    ),
    catalog.RAW_NEWS.name: (
        120,
        {
            "article_id": [f"a{index}" for index in range(40)],
            "title": [
                None,
                "",
                " ",
                "CAFÉ opens",
                "café's night-time 24hour café",
                "ÜBER alles 🚲",
            ],
            "url": [None, "a", "b"],
            "source_name": [None, *_EDGE_CASE_NAMES],
            "published_at": [
                None,
                at("2026-03-01T23:59:59"),
                at("2026-03-02"),
                *_LOAD_TIMES,
            ],
        },
    ),
    catalog.RAW_COUNTRIES.name: (
        3,
        {
            "country_code": lambda index: ["GB", "gb", "FR"][index],
            "languages": [[], [None], ["Z", None, "A"]],
        },
    ),
    catalog.RAW_BIKEPOINTS.name: (
        900,
        {
            "station_id": [
                f"{name}{index}" for name in _EDGE_CASE_NAMES for index in range(4)
            ],
            "snapshot_date": [
                date(2026, 2, 10) + timedelta(days=day) for day in range(22)
            ],
            "station_name": [None, "Quay", "Quay", "quay"],
            "lat": _LATITUDES,
            "lon": _LONGITUDES,
            "nb_bikes": [None, -1, 0, 0, 0, 0, 4, 5, 12, 101],
            "nb_empty_docks": [None, 0, 3],
            "nb_docks": [None, -1, 0, 9, 10, 10, 10],
        },
    ),
    catalog.RAW_BANK_HOLIDAYS.name: (
        20,
        {
            "division": ["england-and-wales", "England-and-Wales", "scotland"],
            "holiday_date": [
                "2026-02-14",
                "2026-02-16",
                "2026-02-30",
                "2026-3-2",
                "2025-12",
                "",
            ],
            "notes": [None, "", "\u00a0\t", "\u2003moved  on\n"],
        },
    ),
    catalog.RAW_CRIME.name: (
        2000,
        {
            "crime_id": range(-5, 1200),
            "persistent_id": [None, "", *(f"case{index}" for index in range(60))],
            "category": [None, "", "Bicycle-Theft", *["bicycle-theft"] * 3],
            "location_type": [None, "Street"],
            "lat": _LATITUDES,
            "lon": _LONGITUDES,
            "street_name": [None, *_EDGE_CASE_NAMES, *"abcdefg"],
            "outcome_status": [None, None, "", "fined"],
            "month": [None, *_BAD_MONTHS, "2025-09", "2025-11", "2025-12", "2026-02"],
        },
    ),
    catalog.INGEST_RUNS.name: (
        300,
        {
            "run_id": lambda index: f"run{index}",
            "table_name": ["raw_crime", "raw_countries", "RAW_CRIME"],
            "rows_inserted": [None, 0, 1, 2, 50],
            "null_violations": [
                [],
                ["value: 2 null(s)"] * 2,
                [None, "a:b: 1", "x", "url: 1"],
            ],
            "range_violations": [
                [],
                ["lon: 03 value(s) outside [-1.0, 0.5]", "lon:  3", "lon: ٣"],
            ],
            "started_at": _timestamp_range("2026-02-22T02:00", timedelta(hours=31), 13),
            "finished_at": [None, *_HOURS],
            "status": [None, "success", "Success", "warning", "failed"],
        },
    ),
    catalog.FUNCTION_LOGS.name: (
        900,
        {
            "log_id": lambda index: index,
            "ts": [
                *_HOURS,
                *_timestamp_range("2026-02-21T17:55", timedelta(seconds=150), 30),
            ],
            "received_at": _timestamp_range("2026-03-01", timedelta(minutes=12), 50),
            "function_name": [None, "", "Ａ", "🚲"],
            "severity": [None, "error", "ERROR", "ERROR", "ERROR"],
            "resource_type": [None, *["cloud_run_revision"] * 5],
            "managed_by": ["other", *["cloudfunctions"] * 5],
            "run_id": [None, *(f"run{index}" for index in range(30))],
        },
    ),
}
_UNIQUE_TABLES = {catalog.RAW_COUNTRIES, catalog.INGEST_RUNS, *catalog.RESPONSE_TABLES}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all input tables, duplicating 10% of the rows where keys need not be unique."""
    rng = random.Random(seed)

    def generate_value(
        values: Sequence | Callable[[int], object], index: int
    ) -> object:
        return values(index) if callable(values) else rng.choice(values)

    for spec in catalog.INPUT_TABLES:
        row_count, columns = _TABLE_GENERATORS.get(spec.name, (0, {}))
        if "ingested_at" in spec.columns:
            columns = columns | {"ingested_at": _LOAD_TIMES}
        rows = [
            {name: generate_value(columns[name], index) for name in columns}
            for index in range(row_count)
        ]
        if spec not in _UNIQUE_TABLES:
            rows += rng.sample(rows, row_count // 10)
        pq.write_table(
            create_arrow_table_from_spec(spec, rows),
            output_dir / f"{spec.name}.parquet",
        )
