"""Small synthetic versions of all input tables, covering ties, duplicates, special characters and malformed JSON."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from skyledger import schemas
from skyledger.sources.feeds import AIR_QUALITY, BUILT_IN_FEEDS, Feed, Field
from tests.building import make_arrow_table, message, make_payload, make_record

# Neighboring cities spanning the antimeridian, two of which have identical coordinates.
CITY_LONGITUDES = {
    "Aldby": 179.6,
    "ALDBY": 179.6,
    "D'Ors/湖": -179.9,
    "50% a=b": -179.4,
    "Silent": -179.0,
}
REPORTING_CITIES = ("Aldby", "ALDBY", "D'Ors/湖", "50% a=b", "Unlisted")
FEEDS = [
    *BUILT_IN_FEEDS.values(),
    Feed("Sea.level", "current", (Field("wave.m", "wave_m", "sea/coast", "buoy"),)),
]
# The series cover a month boundary, the models' last training day, the dashboard date and a DST transition.
SERIES_START_TIMES = (
    datetime(2026, 1, 31),
    datetime(2026, 2, 21),
    datetime(2026, 2, 27),
    datetime(2026, 3, 7, 12),
)

COLUMNS = {
    "cities": schemas.CITY,
    "feed_fields": schemas.FEED_FIELD,
    "feed_runs": schemas.FEED_RUN,
    "api_payloads": schemas.PAYLOAD,
    "topic_messages": schemas.MESSAGE,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
    "air_quality_lake": schemas.RECORD,
    **{f"{name}_metrics": schemas.ANALYTIC for name in BUILT_IN_FEEDS},
}


def _generate_records(rng: random.Random, feed: Feed) -> Iterator[dict]:
    for city, field, start_time in product(
        REPORTING_CITIES, feed.fields, SERIES_START_TIMES
    ):
        baseline = rng.choice([0, 30, 45])
        is_constant = rng.random() < 0.2
        for step in range(0 if rng.random() < 0.2 else 40):
            event_time = start_time + timedelta(
                hours=step, minutes=15 * (rng.random() < 0.03)
            )
            for _ in range(rng.choices([0, 1, 2, 4], [1, 10, 6, 2])[0]):
                value = (
                    baseline
                    if is_constant
                    else round(baseline + 8 * math.sin(step / 4) + rng.random() * 3, 1)
                )
                yield make_record(
                    city=city,
                    metric=field.metric,
                    event_time=event_time,
                    value=rng.choices([value, -999, 5000], [98, 1, 1])[0],
                    unit=rng.choices(
                        ["°C", "km/h", "°F", "mph", "m/s", ""], [20, 5, 1, 1, 1, 1]
                    )[0],
                    ingested_at=start_time
                    + timedelta(hours=rng.choice([-6, 20, 48, 200])),
                    run_id=f"r{rng.randrange(6)}",
                )


def _generate_messages(rng: random.Random) -> Iterator[dict]:
    edge_cases = [
        {"msg_value": None},
        {"msg_value": b"\xff{}"},
        {"msg_value": b'{"city": "Ald'},
        {"msg_value": b"[]"},
        {"msg_key": None},
        {"unit": None},
        {"source": ...},
        {"value": "12.5"},
        {"value": "12,5"},
        {"event_time": "2026-02-30T00:00"},
        {"event_time": "2026-03-08T05:30:00.25+03:30"},
    ]
    for offset in range(900):
        feed = rng.choice(FEEDS[:3])
        base_fields = {
            "topic": feed.topic,
            "partition_no": rng.randrange(3),
            "appended_at": datetime(2026, 3, 1)
            + timedelta(seconds=rng.choice([0, 0, 180, 181, 172_800, 172_801])),
            "city": rng.choice(REPORTING_CITIES[:3]),
            "metric": rng.choice([feed.fields[0], feed.fields[2], *feed.fields]).metric,
            "event_time": rng.choice(SERIES_START_TIMES[2:])
            + timedelta(hours=rng.choice([0, 13, 14])),
            "ingested_at": datetime(2026, 3, 1, microsecond=rng.randrange(3)),
            "value": rng.choice([-4.5, 0.1, 55.0, 55.1, 80.0]),
            "run_id": f"r{rng.randrange(6)}",
        }
        yield message(
            offset,
            **{
                **base_fields,
                **(rng.choice(edge_cases) if rng.random() < 0.15 else {}),
            },
        )


def _generate_payloads(rng: random.Random) -> Iterator[dict]:
    def random_value() -> object:
        return rng.choices(
            [rng.randrange(-50, 400) / 10, 0, None, "1.25e+01", "n/a"],
            [80, 8, 8, 3, 0.5],
        )[0]

    def random_timestamp() -> object:
        timestamp = f"2026-03-08T{rng.randrange(4):02}:00"
        return rng.choices(
            [timestamp, timestamp + ":00Z", timestamp + ":30-05:00", None, "pending"],
            [80, 8, 8, 1, 1],
        )[0]

    for fetch_id in range(200):
        feed = rng.choice(FEEDS)
        field_names = [
            field.api_field for field in feed.fields if rng.random() < 0.8
        ] + ["Unlisted"]
        section = {
            "time": random_timestamp(),
            **{name: random_value() for name in field_names},
        }
        if feed.section == "hourly":
            section = {
                name: [random_value() for _ in range(rng.randrange(6))]
                for name in field_names
            }
            section["time"] = [random_timestamp() for _ in range(rng.randrange(5))]
        body = {
            feed.section: section,
            f"{feed.section}_units": {
                name: rng.choice(["µ", "μ", None]) for name in field_names
            },
        }
        edge_cases = [
            {"body": None},
            {"body": "<html>"},
            {"http_status": 503},
            {"city": "aldby"},
            {"feed": "marine"},
        ]
        base_fields = {
            "body": body,
            "feed": feed.name,
            "city": rng.choice(REPORTING_CITIES[:3]),
            "run_id": f"r{rng.randrange(6)}",
            "fetched_at": datetime(2026, 3, rng.choice([7, 8, 12]), 2, 30, 0, 250),
        }
        yield make_payload(
            fetch_id,
            **{
                **base_fields,
                **(rng.choice(edge_cases) if rng.random() < 0.15 else {}),
            },
        )


def _generate_runs() -> Iterator[dict]:
    outcomes = [
        ("published", 20),
        ("published", 500),
        ("queued", None),
        ("success", 400),
        ("failed", None),
    ]
    runs = [*enumerate(outcomes), (8, ("published", 3)), (9, ("published", 0))]
    for run_no, (feed, (run_index, (state, produced_count))) in enumerate(
        product(BUILT_IN_FEEDS, runs)
    ):
        run = {
            "run_no": run_no,
            "feed": feed,
            "run_id": f"r{run_index}",
            "started_at": datetime(2026, 3, 1 + run_index),
        }
        yield {**run, "state": state, "produced_count": produced_count}


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    metric_tables = {
        f"{name}_metrics": list(_generate_records(rng, feed))
        for name, feed in BUILT_IN_FEEDS.items()
    }
    lake_rows = [
        {
            **row,
            "ingested_at": row["ingested_at"] + timedelta(microseconds=7),
            "unit": row["unit"] or None,
        }
        for row in metric_tables["air_quality_metrics"]
        for _ in range(rng.choices([0, 1, 2], [1, 20, 1])[0])
    ]
    offsets = [
        {
            "topic": AIR_QUALITY.topic,
            "partition_no": n,
            "committed_offset": 450 * n + 450,
        }
        for n in range(2)
    ]
    return {
        **metric_tables,
        "air_quality_lake": lake_rows,
        "cities": [
            {"city": city, "latitude": 12.0, "longitude": longitude}
            for city, longitude in CITY_LONGITUDES.items()
        ],
        "feed_runs": list(_generate_runs()),
        "api_payloads": list(_generate_payloads(rng)),
        "topic_messages": list(_generate_messages(rng)),
        "consumer_offsets": offsets,
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet. Omitted tables are empty, except the feed registry, which has default rows."""
    registry = [
        {"feed": feed.name, "section": feed.section, **vars(field)}
        for feed in FEEDS
        for field in feed.fields
    ]
    for name, columns in COLUMNS.items():
        table = make_arrow_table(
            columns, {"feed_fields": registry, **rows_by_table}.get(name, [])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
