"""The feed registry: the API fields each feed requests and the labels assigned to its records."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, get, lit

from skyledger import schemas
from skyledger.session import collect_bounded

TOPIC_SUFFIX = "_raw"
TABLE_SUFFIX = "_metrics"
MAX_REGISTRY_ROWS = 10_000

# The response section that holds one value per field. All other sections hold parallel arrays.
SNAPSHOT_SECTION = "current"
HOURLY_SECTION = "hourly"


@dataclass(frozen=True)
class Field:
    """An API response field and the labels assigned to its records."""

    api_field: str
    metric: str
    domain: str
    source: str


@dataclass(frozen=True)
class Feed:
    """A type of API request. ``parser`` names a registered parser that overrides the default positional one."""

    name: str
    section: str
    fields: tuple[Field, ...]
    parser: str | None = None

    @property
    def topic(self) -> str:
        """The topic that the feed's records are published to."""
        return self.name + TOPIC_SUFFIX


FeedRegistry = Mapping[str, Feed]


def build_feed_registry(feeds: Iterable[Feed]) -> dict[str, Feed]:
    """Build a registry of the given feeds, keyed by name."""
    return {feed.name: feed for feed in feeds}


def _fields(metrics: Mapping[str, str], domain: str, source: str) -> tuple[Field, ...]:
    return tuple(
        Field(api_field, metric, domain, source)
        for api_field, metric in metrics.items()
    )


# Maps API weather field names to stored metric names.
_SNAPSHOT_METRICS = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
    "precipitation": "precipitation_mm",
}
_HOURLY_METRICS = {**_SNAPSHOT_METRICS, "surface_pressure": "surface_pressure_hpa"}

CURRENT_WEATHER = Feed(
    "current_weather",
    SNAPSHOT_SECTION,
    _fields(_SNAPSHOT_METRICS, "weather", "meteo-api"),
)
HOURLY_WEATHER = Feed(
    "hourly_weather", HOURLY_SECTION, _fields(_HOURLY_METRICS, "weather", "meteo-api")
)
AIR_QUALITY = Feed(
    "air_quality",
    HOURLY_SECTION,
    _fields(
        {name: name for name in schemas.POLLUTANTS},
        "air_quality",
        "meteo-api-air-quality",
    ),
)
BUILT_IN_FEEDS: FeedRegistry = build_feed_registry(
    [CURRENT_WEATHER, HOURLY_WEATHER, AIR_QUALITY]
)


def read_feeds(feed_fields: DataFrame) -> FeedRegistry:
    """Load the registry from a table with one row per feed and API field."""
    selected = feed_fields.select(
        "feed", "section", "api_field", "metric", "domain", "source"
    )
    rows = sorted(
        {
            tuple(row)
            for row in collect_bounded(selected, MAX_REGISTRY_ROWS, "registry rows")
        }
    )
    feeds = [
        Feed(name, section, tuple(Field(*row[2:]) for row in field_rows))
        for (name, section), field_rows in groupby(rows, key=lambda row: row[:2])
    ]
    if len(build_feed_registry(feeds)) < len(feeds):
        raise ValueError("a feed is registered with more than one section")
    return build_feed_registry(feeds)


def get_feed(feeds: FeedRegistry, name: str) -> Feed:
    """Look up a feed by exact name. Raise ``ValueError`` if it is not registered."""
    if name not in feeds:
        raise ValueError(
            f"unknown feed {name!r}; registered feeds: {', '.join(sorted(feeds))}"
        )
    return feeds[name]


def topic_for_feed(feed: Column | str) -> Column:
    """Derive the topic name from a feed name column."""
    return concat(feed, lit(TOPIC_SUFFIX))


_FEED_TYPE = (
    "array<struct<feed:string,section:string,fields:array<struct<api_field:string,metric:string,"
    "domain:string,source:string>>>>"
)


def feeds_literal(feeds: FeedRegistry) -> Column:
    """Return the registry as a literal array of (``feed``, ``section``, ``fields``) structs, avoiding a join."""
    entries = [
        {
            "feed": feed.name,
            "section": feed.section,
            "fields": [vars(field) for field in feed.fields],
        }
        for feed in feeds.values()
    ]
    return from_json(lit(json.dumps(entries)), _FEED_TYPE)


def registry_entry(feeds: FeedRegistry) -> Column:
    """Return the registry entry for a row's ``feed``, or null if the feed is not registered."""
    return get(
        F.filter(feeds_literal(feeds), lambda entry: entry.feed == col("feed")), 0
    )
