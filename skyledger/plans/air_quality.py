"""Air-quality analyses over readings deduplicated to their latest record. Negative values are invalid."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count_distinct,
    count_if,
    covar_pop,
    date_add,
    desc,
    explode,
    hour,
    lit,
    max_by,
    row_number,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from skyledger.functions import geo
from skyledger.functions.aggregates import lookup_by_metric
from skyledger.functions.expressions import alias_columns
from skyledger.functions.times import HOUR, to_utc_date, to_micros
from skyledger.operators.clipping import sigma_clip
from skyledger.operators.components import proximity_regions
from skyledger.operators.joins import join_dimension
from skyledger.operators.nearest import (
    covering_cells,
    find_nearest_within_radius,
    initial_cell_size,
)
from skyledger.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    latest_copies,
    latest_copies_for_metrics,
    with_event_month,
    drop_sentinels,
)
from skyledger.operators.series import find_streaks, trailing_means
from skyledger.plans.dashboards import aggregate_by_day_and_city
from skyledger.scratch import materialize

# Averaging window and minimum reading count (75% of the window's hours) for each pollutant.
AVERAGING_WINDOWS = {"pm2_5": (24 * HOUR, 18), "ozone": (8 * HOUR, 6)}

# Upper bounds of index levels 1 to 5 in μg/m³. Ties for the main pollutant go to the one listed first.
INDEX_BREAKPOINTS = {
    "pm2_5": [10, 20, 25, 50, 75],
    "pm10": [20, 40, 50, 100, 150],
    "ozone": [50, 100, 130, 240, 380],
    "nitrogen_dioxide": [40, 90, 120, 230, 340],
    "sulphur_dioxide": [100, 200, 350, 500, 750],
}
POOR_LEVEL = 4

_IS_NON_NEGATIVE = "value >= 0"


def daily_index(air_quality: DataFrame) -> DataFrame:
    """Return the highest index level, its most frequent pollutant and the hours of poor air per day and city."""
    exceeded_breakpoints = F.filter(
        lookup_by_metric(INDEX_BREAKPOINTS), lambda limit: col("value") > limit
    )
    readings = (
        latest_copies_for_metrics(air_quality, *INDEX_BREAKPOINTS)
        .where(_IS_NON_NEGATIVE)
        .withColumn("level", array_size(exceeded_breakpoints) + 1)
    )
    hour_bit = call_function("shiftleft", lit(1), hour("event_time"))
    level_stats = readings.groupBy(
        to_utc_date("event_time").alias("day"), *SERIES_KEY, "level"
    ).agg(F.count("*").alias("readings"), bit_or(hour_bit).alias("hours"))
    precedence = lookup_by_metric(
        {metric: -index for index, metric in enumerate(INDEX_BREAKPOINTS)}
    )
    poor_hours_mask = bit_or(
        when(col("level") >= POOR_LEVEL, col("hours")).otherwise(0)
    )
    return level_stats.groupBy("day", "city").agg(
        F.max("level").alias("index_level"),
        max_by("metric", struct("level", "readings", precedence)).alias(
            "main_pollutant"
        ),
        bit_count(poor_hours_mask).cast("bigint").alias("poor_hours"),
        size(collect_set("metric")).cast("bigint").alias("pollutant_count"),
    )


def daily_pm25(air_quality: DataFrame) -> DataFrame:
    """Return the mean PM2.5 and reading count per day and city."""
    readings = latest_copies_for_metrics(air_quality, "pm2_5").where(_IS_NON_NEGATIVE)
    return aggregate_by_day_and_city(
        readings, avg("value").alias("avg_pm2_5"), F.count("*").alias("reading_count")
    )


def monthly_rollup(air_quality: DataFrame) -> DataFrame:
    """Aggregate each pollutant by month and city, then roll those results up to monthly and overall levels."""
    readings = with_event_month(latest_copies(air_quality).where(_IS_NON_NEGATIVE))
    city_month_stats = readings.groupBy("metric", "event_month", "city").agg(
        F.count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
    )
    group_keys = [col(name) for name in ("metric", "event_month", "city")]
    level = (
        when(col("city").isNotNull(), "city")
        .when(col("event_month").isNotNull(), "month")
        .otherwise("all")
    )
    return (
        city_month_stats.withColumn("member", col("city"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("member").alias("city_count"),
            (F.sum("total") / F.sum("readings")).alias("avg_value"),
            F.max("peak").alias("max_value"),
        )
        .select(level.alias("level"), "*")
    )


def rolling_means(air_quality: DataFrame) -> DataFrame:
    """Return each reading's mean over its pollutant's trailing window, or null if the window has too few readings."""
    window_micros = lookup_by_metric(
        {metric: to_micros(length) for metric, (length, _) in AVERAGING_WINDOWS.items()}
    )
    min_readings = lookup_by_metric(
        {metric: count for metric, (_, count) in AVERAGING_WINDOWS.items()}
    )
    window_stats = trailing_means(
        latest_copies_for_metrics(air_quality, *AVERAGING_WINDOWS).where(
            _IS_NON_NEGATIVE
        ),
        SERIES_KEY,
        window_micros,
    )
    mean = when(col("window_count") >= min_readings, col("window_mean"))
    return window_stats.select(*READING_KEY, "window_count", mean.alias("rolling_mean"))


def pollution_episodes(
    air_quality: DataFrame,
    threshold: float = 35,
    max_gap: timedelta = 3 * HOUR,
    min_readings: int = 6,
) -> DataFrame:
    """Find streaks of PM2.5 readings above ``threshold`` that are at most ``max_gap`` apart."""
    exceedances = latest_copies_for_metrics(air_quality, "pm2_5").where(
        col("value") > threshold
    )
    return find_streaks(exceedances, ["city"], timedelta(0), max_gap, min_readings)


def daily_ranking(
    air_quality: DataFrame, top_n: int = 10, min_readings: int = 18
) -> DataFrame:
    """Return each day's ``top_n`` cities by mean PM2.5, with their rank on the previous day.

    This avoids ranking every city: Spark applies the top-N limit before the shuffle, and the previous
    rank is computed as one plus the number of cities that ranked higher.
    """
    daily = (
        daily_pm25(air_quality)
        .where(col("reading_count") >= min_readings)
        .drop("reading_count")
    )
    daily = materialize(daily, "daily-pm25")
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("avg_pm2_5"), "city")
    )
    top_cities = daily.withColumn("place", rank).where(col("place") <= top_n)

    # Both broadcasts hold at most ``top_n`` rows per calendar day.
    sort_key = struct((-col("avg_pm2_5")).alias("lowness"), "city")
    previous_day = daily.select(
        date_add("day", 1).alias("day"), "city", sort_key.alias("standing")
    )
    top_city_keys = broadcast(top_cities.select("day", "city"))
    previous_sort_keys = previous_day.join(
        top_city_keys, ["day", "city"]
    ).withColumnRenamed("standing", "own")
    previous_ranks = (
        previous_day.drop("city")
        .join(broadcast(previous_sort_keys), "day")
        .groupBy("day", "city")
        .agg(
            count_if(col("standing") <= col("own")).cast("int").alias("previous_place")
        )
    )
    return top_cities.join(previous_ranks, ["day", "city"], "left").select(
        "day", "place", "city", "avg_pm2_5", "previous_place"
    )


def weather_correlation(
    hourly: DataFrame, air_quality: DataFrame, min_pairs: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of each weather metric and pollutant per city, joined on event time."""

    def prepare_readings(df: DataFrame, metric_col: str, value_col: str) -> DataFrame:
        readings = drop_sentinels(latest_copies(df))
        renamed = {metric_col: col("metric"), value_col: col("value").cast("double")}
        return readings.select("city", "event_time", *alias_columns(renamed))

    pairs = prepare_readings(hourly, "weather_metric", "x").join(
        prepare_readings(air_quality, "pollutant", "y"), ["city", "event_time"]
    )
    is_defined = (
        (F.count("*") >= min_pairs)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("city", "weather_metric", "pollutant").agg(
        F.count("*").alias("pair_count"),
        when(is_defined, correlation).alias("correlation"),
    )


def clipped_baselines(
    air_quality: DataFrame, sigmas: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute the baseline and spread of each series after sigma clipping removes outliers and sentinels."""
    clipped = sigma_clip(latest_copies(air_quality), SERIES_KEY, sigmas, max_iterations)
    column_mapping = {
        "count": "reading_count",
        "kept": "kept_count",
        "passes": "rounds",
        "mean": "baseline",
    }
    return clipped.withColumnsRenamed(column_mapping)


def impute_from_nearest_city(
    air_quality: DataFrame, cities: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Impute missing daily PM2.5 means for registered cities from the nearest city with data within ``radius_km``."""
    observed = materialize(
        daily_pm25(air_quality).join(cities, "city").drop("reading_count"), "covered"
    )
    # A city is a candidate only on days when a nearby grid cell has data.
    point = col("point")
    city_cell = geo.grid_cell(point, initial_cell_size(radius_km))
    observed_cells = (
        geo.with_cartesian_point(observed)
        .select("day", city_cell.alias("cell"))
        .distinct()
    )
    nearby_cells = geo.with_cartesian_point(cities).withColumn(
        "cell", explode(covering_cells(point, radius_km))
    )
    candidates = (
        join_dimension(nearby_cells, observed_cells, ["cell"])
        .select("day", *cities.columns)
        .distinct()
    )
    missing = materialize(
        candidates.join(observed, ["day", "city"], "left_anti"), "blank"
    )
    donors = observed.select(
        "day", struct("city", "avg_pm2_5").alias("site"), "latitude", "longitude"
    )
    return find_nearest_within_radius(missing, donors, ["day"], radius_km).select(
        "day",
        "city",
        col("site.city").alias("donor_city"),
        "distance_km",
        "site.avg_pm2_5",
    )


def smog_regions(
    air_quality: DataFrame,
    cities: DataFrame,
    threshold: float = 25,
    link_km: float = 75,
) -> DataFrame:
    """Group each day's polluted cities into connected components, linking cities at most ``link_km`` apart."""
    polluted = (
        daily_pm25(air_quality).where(col("avg_pm2_5") > threshold).join(cities, "city")
    )
    locations = polluted.select(
        "day", col("city").alias("place"), "latitude", "longitude"
    )
    return proximity_regions(locations, ["day"], link_km).withColumnRenamed(
        "place", "city"
    )
