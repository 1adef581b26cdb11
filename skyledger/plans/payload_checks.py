"""Data quality checks on raw API payloads, after landing and before publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_keys,
    transform,
)

from skyledger.functions.expressions import with_columns_evaluated_once, alias_columns
from skyledger.functions.json_text import parse_json_array
from skyledger.functions.times import (
    HOUR,
    to_utc_date,
    epoch_micros,
    to_micros,
    parse_time,
)
from skyledger.session import spread
from skyledger.sources.api import FORECAST_DAYS, PAST_DAYS, request_window
from skyledger.sources.feeds import (
    HOURLY_SECTION,
    FeedRegistry,
    feeds_literal,
    build_feed_registry,
)
from skyledger.sources.payloads import (
    HTTP_OK,
    PositionalParser,
    member,
    unit_of,
    with_sections,
)

# Section keys that describe the time axis rather than measurements.
TIME_AXIS_KEYS = ("time", "interval")


def _parse_responses(payloads: DataFrame, feeds: FeedRegistry) -> DataFrame:
    ok_responses = payloads.where(
        col("feed").isin(list(feeds)) & (col("http_status") == HTTP_OK)
    )
    return with_sections(spread(ok_responses, "fetch_id"), feeds)


def _filter_hourly_feeds(feeds: FeedRegistry) -> FeedRegistry:
    return build_feed_registry(
        feed for feed in feeds.values() if feed.section == HOURLY_SECTION
    )


def _parse_hourly_responses(payloads: DataFrame, feeds: FeedRegistry) -> DataFrame:
    """Return hourly feed responses that have a non-empty time axis, parsed into a ``times`` column."""
    times = transform(parse_json_array(member("time")), parse_time)
    return with_columns_evaluated_once(
        _parse_responses(payloads, _filter_hourly_feeds(feeds)), times=times
    ).where(array_size("times") > 0)


def window_coverage(
    payloads: DataFrame,
    feeds: FeedRegistry,
    past_days: int = PAST_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Check each hourly response's timestamps against the request window and count the missing hours."""
    start, end = request_window(to_utc_date("fetched_at"), past_days, forecast_days)

    def count_times(condition: Callable[[Column], Column]) -> Column:
        return array_size(F.filter("times", condition)).cast("bigint")

    def is_in_window(time: Column) -> Column:
        return (time >= start) & (time < end)

    whole_hours = F.filter(
        "times",
        lambda time: is_in_window(time) & (epoch_micros(time) % to_micros(HOUR) == 0),
    )
    hours_missing = 24 * (past_days + forecast_days) - array_size(
        array_distinct(whole_hours)
    )
    return _parse_hourly_responses(payloads, feeds).select(
        "fetch_id",
        "feed",
        count_times(is_in_window).alias("times_inside"),
        count_times(lambda time: time < start).alias("times_before"),
        count_times(lambda time: time >= end).alias("times_after"),
        count_times(lambda time: time.isNull()).alias("times_bad"),
        hours_missing.cast("bigint").alias("hours_missing"),
    )


def series_alignment(payloads: DataFrame, feeds: FeedRegistry) -> DataFrame:
    """Count null values and arrays that are absent, shorter or longer than the time axis, per hourly feed and field."""
    fields = _parse_hourly_responses(payloads, feeds).select(
        "feed",
        "members",
        array_size("times").alias("hours"),
        explode("entry.fields.api_field").alias("api_field"),
    )
    hours = col("hours")
    length = array_size("values")
    non_null_count = coalesce(
        array_size(array_compact(F.slice("values", 1, hours))), lit(0)
    )
    field_stats = with_columns_evaluated_once(
        fields, values=parse_json_array(member(col("api_field")))
    ).select(
        "feed",
        "api_field",
        hours,
        length.alias("length"),
        non_null_count.alias("filled"),
    )
    # Include registered fields even if no payload was received.
    registered = payloads.sparkSession.range(1).select(
        inline(feeds_literal(_filter_hourly_feeds(feeds)))
    )
    registered = registered.select(
        "feed", explode("fields.api_field").alias("api_field")
    )
    length = col("length")
    return (
        field_stats.unionByName(registered, allowMissingColumns=True)
        .groupBy("feed", "api_field")
        .agg(
            count(hours).alias("payload_count"),
            count_if(hours.isNotNull() & length.isNull()).alias("absent_count"),
            count_if(length < hours).alias("short_count"),
            count_if(length > hours).alias("long_count"),
            coalesce(F.sum("filled"), lit(0)).alias("filled_values"),
            coalesce(F.sum(hours - col("filled")), lit(0)).alias("missing_values"),
        )
    )


def schema_drift(payloads: DataFrame, feeds: FeedRegistry) -> DataFrame:
    """List each feed's observed fields and units, whether each field is registered, and its first and last fetch."""
    api_field = col("api_field")
    measurement_keys = array_except(map_keys("members"), lit(list(TIME_AXIS_KEYS)))
    return (
        _parse_responses(payloads, feeds)
        .withColumn("api_field", explode(measurement_keys))
        .groupBy(
            "feed",
            api_field,
            unit_of(api_field).alias("unit"),
            array_contains("entry.fields.api_field", api_field).alias("listed"),
        )
        .agg(
            count("*").alias("payload_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def daily_api_health(
    payloads: DataFrame, cities: DataFrame, feeds: FeedRegistry
) -> DataFrame:
    """Count failed requests for registered cities, and cities whose requests all failed, per feed and day."""
    reason = col("reason")
    validated = PositionalParser(feeds).vet(
        payloads.where(col("feed").isin(list(feeds))), cities
    )
    counts = {
        "requests": count("*"),
        "http_errors": count_if(reason == "http_error"),
        "bad_answers": count_if(reason != "http_error"),
    }
    return (
        validated.where(~reason.eqNullSafe("unknown_city"))
        .groupBy("feed", to_utc_date("fetched_at").alias("day"), "city")
        .agg(*alias_columns(counts), bool_and(reason.isNotNull()).alias("has_no_data"))
        .groupBy("feed", "day")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            count("*").alias("cities_asked"),
            count_if("has_no_data").alias("cities_without_data"),
        )
    )
