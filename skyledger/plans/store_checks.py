"""Completeness and freshness checks for the analytic tables, passed as DataFrames keyed by table name."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    arrays_zip,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    getbit,
    greatest,
    hour,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from skyledger import schemas
from skyledger.functions.expressions import alias_columns
from skyledger.functions.times import (
    DAY,
    HOUR,
    at,
    to_utc_date,
    from_epoch_micros,
    to_micros,
    month_key,
)
from skyledger.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    compare_row_counts,
    to_analytic_schema,
    union_with_label,
)
from skyledger.sources.api import FORECAST_DAYS
from skyledger.sources.feeds import TABLE_SUFFIX, FeedRegistry, feeds_literal


def reconcile(analytic: DataFrame, lake: DataFrame) -> DataFrame:
    """Count unmatched rows in the analytic table and the lake per city and ingestion date, including duplicates."""
    analytic_count = col("in_left")
    lake_count = col("in_right")
    return (
        compare_row_counts(analytic, to_analytic_schema(lake), list(schemas.ANALYTIC))
        .groupBy("city", to_utc_date("ingested_at").alias("load_day"))
        .agg(
            F.sum(analytic_count).alias("analytic_rows"),
            F.sum(lake_count).alias("lake_rows"),
            F.sum(greatest(analytic_count - lake_count, lit(0))).alias("only_analytic"),
            F.sum(greatest(lake_count - analytic_count, lit(0))).alias("only_lake"),
            bool_and(analytic_count == lake_count).alias("in_sync"),
        )
    )


def freshness(
    tables: Mapping[str, DataFrame],
    cities: DataFrame,
    as_of: datetime,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Classify each table and city as ``fresh``, ``stale`` or ``never`` loaded, based on its last ingestion time."""
    stored = union_with_label(tables).select(
        "table_name", *READING_KEY, "ingested_at", lit(False).alias("registered")
    )
    table_name = explode(lit(list(tables))).alias("table_name")
    registered = cities.select(table_name, "city", lit(True).alias("registered"))
    return (
        stored.unionByName(registered, allowMissingColumns=True)
        .groupBy("table_name", "city")
        .agg(
            bool_or("registered").alias("registered"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.max("event_time").alias("last_event_time"),
            count_distinct("metric").alias("metric_count"),
        )
        .withColumn(
            "status", _freshness_status(col("last_ingested_at"), as_of, max_age)
        )
    )


def table_status(
    tables: Mapping[str, DataFrame],
    dead_letters: Mapping[str, DataFrame],
    cities: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Report each table's row count, last load, dead-letter count and registered cities per ``freshness`` status."""
    load_aggs = count("ingested_at").alias("rows"), F.max("ingested_at").alias("last")
    stored = union_with_label(
        {name: df.groupBy("city").agg(*load_aggs) for name, df in tables.items()}
    )
    registered = cities.select(
        explode(lit(list(tables))).alias("table_name"),
        "city",
        lit(True).alias("listed"),
    )
    per_city = (
        stored.unionByName(registered, allowMissingColumns=True)
        .groupBy("table_name", "city")
        .agg(
            zeroifnull(F.sum("rows")).alias("rows"),
            F.max("last").alias("last"),
            bool_or("listed").alias("listed"),
        )
    )
    status = when(col("listed"), _freshness_status(col("last"), as_of, DAY))
    city_counts = {
        f"{name}_cities": count_if(status == name)
        for name in ("fresh", "stale", "never")
    }
    totals = per_city.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.max("last").alias("last_ingested_at"),
        *alias_columns(city_counts),
    )
    dead_letter_counts = union_with_label(
        {
            name: df.agg(count("*").alias("dead_letters"))
            for name, df in dead_letters.items()
        }
    )
    report = dead_letter_counts.join(totals, "table_name", "left").fillna(0)
    return report.select(
        "table_name", "row_count", "last_ingested_at", "dead_letters", *city_counts
    )


def _freshness_status(last_load: Column, as_of: datetime, max_age: timedelta) -> Column:
    return (
        when(last_load.isNull(), "never")
        .when(last_load < at(as_of - max_age), "stale")
        .otherwise("fresh")
    )


def missing_hours(tables: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Find gaps in each hourly series and the number of past days a backfill on ``run_date`` must request.

    Each series is first aggregated to a 24-bit hour mask per day, so the lag window processes
    one row per day regardless of how many duplicates are stored.
    """
    series_keys = ["table_name", *SERIES_KEY]
    midnight_hour = unix_date(to_utc_date("event_time")).cast("bigint") * 24
    hour_bit = call_function("shiftleft", lit(1), hour("event_time"))
    daily_masks = (
        union_with_label(tables)
        .groupBy(*series_keys, midnight_hour.alias("first_hour"))
        .agg(bit_or(hour_bit).alias("mask"))
    )
    first_hour = col("first_hour")
    present_hours = F.filter(
        sequence(first_hour, first_hour + 23),
        lambda _, index: getbit("mask", index) == 1,
    )
    hours = col("hours")
    prev_hour = col("before")
    next_hour = col("after")
    prev_last_hour = lag(array_max(hours)).over(
        Window.partitionBy(*series_keys).orderBy(first_hour)
    )
    gap_start = from_epoch_micros((prev_hour + 1) * to_micros(HOUR))
    return (
        daily_masks.withColumn("hours", present_hours)
        .withColumn("earlier", array_prepend(hours, prev_last_hour))
        .select(
            *series_keys,
            inline(arrays_zip(col("earlier").alias("before"), hours.alias("after"))),
        )
        .where(next_hour - prev_hour > 1)
        .select(
            *series_keys,
            gap_start.alias("gap_start"),
            from_epoch_micros((next_hour - 1) * to_micros(HOUR)).alias("gap_end"),
            (next_hour - prev_hour - 1).alias("missing_hours"),
            datediff(lit(run_date), to_utc_date(gap_start)).alias("past_days"),
        )
    )


def backfill_requests(
    gaps: DataFrame, cities: DataFrame, feeds: FeedRegistry
) -> DataFrame:
    """Build one ``api.fetch`` request per feed and registered city to backfill all its ``missing_hours``.

    Each request includes only the fields with gaps and goes back no further than the oldest gap.
    """
    matching_feeds = F.filter(
        feeds_literal(feeds),
        lambda entry: concat(entry.feed, lit(TABLE_SUFFIX)) == col("table_name"),
    )
    api_field = F.filter(
        "fields", lambda field: field.metric == col("metric")
    ).api_field
    request_params = (
        gaps.select("*", inline(matching_feeds))
        .withColumn("api_field", explode(api_field))
        .groupBy("feed", "section", "city")
        .agg(
            array_join(sort_array(collect_set("api_field")), ",").alias("fields"),
            greatest(F.max("past_days"), lit(0)).alias("past_days"),
            F.sum("missing_hours").alias("missing_readings"),
        )
    )
    return request_params.join(cities, "city").select(
        "feed",
        "section",
        *schemas.CITY,
        "fields",
        lit("UTC").alias("timezone"),
        "past_days",
        lit(FORECAST_DAYS).alias("forecast_days"),
        "missing_readings",
    )


def arrival_lags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count all rows, rows ingested after month end and first arrivals per table, event month and lag in days."""
    daily_counts = union_with_label(
        {name: _count_arrivals_by_day(df) for name, df in tables.items()}
    )
    after_month_end = when(
        month_key("load_day") > month_key("day"), col("rows")
    ).otherwise(0)
    lag_days = datediff("load_day", "day")
    return daily_counts.groupBy(
        "table_name", month_key("day").alias("event_month"), lag_days.alias("lag_days")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum(after_month_end).alias("after_month_end"),
        F.sum("first_copies").alias("first_arrivals"),
    )


def _count_arrivals_by_day(df: DataFrame) -> DataFrame:
    """Count all ``rows`` and first arrivals (``first_copies``) by event ``day`` and ``load_day``."""
    date_keys = [
        to_utc_date("event_time").alias("day"),
        to_utc_date("ingested_at").alias("load_day"),
    ]
    first_arrivals = df.groupBy(*READING_KEY).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    row_counts = df.groupBy(*date_keys).agg(count("*").alias("rows"))
    first_arrival_counts = first_arrivals.groupBy(*date_keys).agg(
        count("*").alias("first_copies")
    )
    return row_counts.unionByName(
        first_arrival_counts, allowMissingColumns=True
    ).fillna(0)
