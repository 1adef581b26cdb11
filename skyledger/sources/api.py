"""Plan and send the API requests for a run."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    date_add,
    date_sub,
    inline,
    lit,
    sort_array,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.times import start_of_day
from skyledger.session import ship_modules_with_tasks
from skyledger.sources.feeds import HOURLY_SECTION, FeedRegistry, feeds_literal

PAST_DAYS = 3
FORECAST_DAYS = 1
TIMEOUT_SECONDS = 45.0

# Sends a GET request with a timeout in seconds and returns the status code and body.
Transport = Callable[[str, float], tuple[int, str]]


def request_window(
    day: Column, past_days: int, forecast_days: int
) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) of the time range for a request made on ``day``."""
    return start_of_day(date_sub(day, past_days)), start_of_day(
        date_add(day, forecast_days)
    )


def build_request_plan(
    cities: DataFrame,
    feeds: FeedRegistry,
    run_date: date,
    past_days: int = PAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Build one request per city and feed. Only hourly feeds have a date range; increase ``past_days`` to backfill."""
    window_start, window_end = request_window(lit(run_date), past_days, forecast_days)
    hourly_columns = {
        "past_days": lit(past_days),
        "forecast_days": lit(forecast_days),
        "window_start": window_start,
        "window_end": window_end,
    }
    return cities.select("*", inline(feeds_literal(feeds))).select(
        "feed",
        "section",
        *schemas.CITY,
        array_join(sort_array("fields.api_field"), ",").alias("fields"),
        lit("UTC").alias("timezone"),
        *[
            when(col("section") == HOURLY_SECTION, value).alias(name)
            for name, value in hourly_columns.items()
        ],
    )


def request_url(endpoint: str, request: Mapping) -> str:
    """Build the URL for one row of a request plan."""
    optional_params = {
        name: request[name]
        for name in ("past_days", "forecast_days")
        if request[name] is not None
    }
    coordinates = {name: request[name] for name in ("latitude", "longitude")}
    fields = {request["section"]: request["fields"]}
    query = urlencode(
        {**coordinates, **fields, **optional_params, "timezone": request["timezone"]},
        safe=",",
    )
    return f"{endpoint}{'&' if '?' in endpoint else '?'}{query}"


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default ``Transport``). Error statuses are returned; slow responses time out."""
    deadline = time.monotonic() + timeout
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        body = bytearray()
        while chunk := response.read1(65_536):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no whole answer within {timeout} seconds")
        return response.status, body.decode("utf-8", errors="replace")


def fetch(
    plan: DataFrame,
    endpoints: Mapping[str, str],
    run_id: str,
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    num_tasks: int | None = None,
    requests_per_task: int = 8,
) -> DataFrame:
    """Fetch the planned requests as payload rows. Status and body are null if no response was received.

    ``endpoints`` maps each feed to its URL. At most ``num_tasks * requests_per_task`` requests run
    concurrently. Every action on the result resends the requests, so write it to the landing table first.
    """
    ship_modules_with_tasks(transport, request_url)
    endpoints = dict(endpoints)
    arrow_schema = pa.schema(
        [
            ("feed", pa.string()),
            ("city", pa.string()),
            ("fetched_at", pa.timestamp("us")),
        ]
        + [("http_status", pa.int32()), ("body", pa.string())]
    )

    def send_request(request: dict) -> dict:
        url = request_url(endpoints[request["feed"]], request)
        try:
            status, body = transport(url, timeout)
        except (OSError, HTTPException):
            status, body = None, None
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        return {
            **request,
            "fetched_at": fetched_at,
            "http_status": status,
            "body": body,
        }

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 32 * requests_per_task
        with ThreadPoolExecutor(requests_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    responses = pool.map(
                        send_request, batch.slice(start, chunk_size).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    repartitioned = plan.repartition(
        num_tasks or plan.sparkSession.sparkContext.defaultParallelism, "feed", "city"
    )
    responses = repartitioned.mapInArrow(
        fetch_batches,
        schemas.to_ddl(schemas.select_columns(schemas.PAYLOAD, *arrow_schema.names)),
    )
    fetch_id = xxhash64("feed", lit(run_id), "city", "fetched_at")
    return responses.withColumns({"fetch_id": fetch_id, "run_id": lit(run_id)}).select(
        *schemas.PAYLOAD
    )
