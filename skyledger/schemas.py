"""Table schemas. All timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Columns = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"

CITY = {"city": "string", "latitude": "double", "longitude": "double"}

FEED_FIELD = dict.fromkeys(
    ["feed", "api_field", "section", "metric", "domain", "source"], "string"
)

FEED_RUN = {
    "run_no": "bigint",
    "feed": "string",
    "run_id": "string",
    "started_at": TIMESTAMP_TYPE,
    "state": "string",
    "produced_count": "bigint",
}

PAYLOAD = {
    "fetch_id": "bigint",
    "feed": "string",
    "run_id": "string",
    "city": "string",
    "fetched_at": TIMESTAMP_TYPE,
    "http_status": "int",
    "body": "string",
}

MESSAGE = {
    "topic": "string",
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "appended_at": TIMESTAMP_TYPE,
    "msg_key": "binary",
    "msg_value": "binary",
}

CONSUMER_OFFSET = {
    "topic": "string",
    "partition_no": "bigint",
    "committed_offset": "bigint",
}

# Parser output: one measured value at full precision.
MEASUREMENT = {
    "event_time": TIMESTAMP_TYPE,
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "domain": "string",
    "metric": "string",
    "value": "double",
    "unit": "string",
    "source": "string",
    "ingested_at": TIMESTAMP_TYPE,
}

# Schema of message values and lake rows: a measurement plus the ID of the run that fetched it.
RECORD = {**MEASUREMENT, "run_id": "string"}

# Analytic table schema: no run ID, single-precision floats and whole-second timestamps.
ANALYTIC = {**MEASUREMENT, "latitude": "float", "longitude": "float", "value": "float"}

MONTHLY_ANALYTIC = {**ANALYTIC, "event_month": "int"}

WEATHER_METRICS = (
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "surface_pressure_hpa",
)
POLLUTANTS = ("pm2_5", "pm10", "ozone", "nitrogen_dioxide", "sulphur_dioxide")

# The API's placeholder for a missing value.
SENTINEL = -999


def select_columns(columns: Columns, *names: str) -> dict[str, str]:
    """Return the named subset of the columns, in the order given."""
    return {name: columns[name] for name in names}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def empty(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer prunes it from joins and unions."""
    return (
        spark.range(0)
        .select(
            *[
                lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            ]
        )
        .limit(0)
    )
