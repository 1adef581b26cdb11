"""Test data builders and helpers. All cities, values and malformed strings are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.stores.table import Table

START = datetime(2026, 1, 30)

CITIES = [
    {"city": "Aldby", "latitude": 10.5, "longitude": 20.25},
    {"city": "ALDBY", "latitude": -33.0, "longitude": 179.9},
]

# Names that need escaping or other special handling in directory names or SQL literals.
EDGE_CASE_NAMES = (
    "Aldby",
    "ALDBY",
    "North/South",
    "D'Ors",
    "Žär 湖",
    "50% a=b+c",
    "${env:HOME} \\ {x}",
    "007",
    " ",
    "",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hour(count: float) -> datetime:
    """Return the timestamp ``count`` hours after ``START``."""
    return START + timedelta(hours=count)


def make_arrow_table(columns: schemas.Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given columns, using null for missing values."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given columns, using null for missing values."""
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def make_record(**changes: object) -> dict:
    """Build a default PM2.5 record, with ``changes`` applied as overrides."""
    labels = {
        "domain": "air_quality",
        "metric": "pm2_5",
        "unit": "μg/m³",
        "source": "test",
        "run_id": "r1",
    }
    return {
        **CITIES[0],
        **labels,
        "event_time": hour(0),
        "value": 12.5,
        "ingested_at": hour(24),
        **changes,
    }


def readings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the analytic schema, where each row overrides the ``make_record`` defaults."""
    return make_df(spark, schemas.ANALYTIC, [make_record(**row) for row in rows])


def records(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the lake record schema, where each row overrides the ``make_record`` defaults."""
    return make_df(spark, schemas.RECORD, [make_record(**row) for row in rows])


def message(offset: int, **changes: object) -> dict:
    """Build an air-quality message.

    Overrides that are not message columns apply to the embedded record. Pass ``...`` to omit a record field.
    """
    record = make_record(
        **{
            name: value
            for name, value in changes.items()
            if name not in schemas.MESSAGE
        }
    )
    record_json = json.dumps(
        {name: value for name, value in record.items() if value is not ...},
        default=datetime.isoformat,
    )
    return {
        "topic": "air_quality_raw",
        "partition_no": 0,
        "msg_offset": offset,
        "appended_at": hour(24) + timedelta(seconds=offset),
        "msg_key": str(record["city"]).encode(),
        "msg_value": record_json.encode(),
        **{name: value for name, value in changes.items() if name in schemas.MESSAGE},
    }


def make_payload(fetch_id: int, body: object, **changes: object) -> dict:
    """Build a successful hourly weather response with optional overrides. A dict ``body`` is serialized to JSON."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    request = {
        "fetch_id": fetch_id,
        "feed": "hourly_weather",
        "run_id": "r1",
        "city": "Aldby",
    }
    return {
        **request,
        "fetched_at": hour(24),
        "http_status": 200,
        "body": body_text,
        **changes,
    }


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column as a sorted list."""
    return sorted(row[0] for row in df.select(name).collect())


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``accumulator`` every time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def list_stored_files(table: Table) -> set[Path]:
    """Return all of the table's Parquet files in storage, including unreferenced ones."""
    table_dir = Path(urlsplit(table.location).path)
    return {
        *table_dir.rglob("*.parquet"),
        *table_dir.with_name(f"{table_dir.name}.versions").rglob("*.parquet"),
    }


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(
    owner: type, method: str, call: int = 1, done: bool = False
) -> Iterator[None]:
    """Inject a crash at invocation number ``call`` of ``method`` and assert that the block fails with it.

    The crash occurs before the method runs, or immediately after it if ``done`` is True.
    """
    original = getattr(owner, method)
    call_counter = iter(range(1, 10_000))

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if done:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
