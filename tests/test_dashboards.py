"""Edge case tests for the dashboard charts."""

import math

from skyledger.plans import dashboards
from tests.building import hour, readings


def test_kpi_cards_report_maxima_since_inclusive_24_hour_cutoff(spark):
    rows = [
        {
            "city": "b",
            "metric": "temperature_c",
            "event_time": hour(-0.01),
            "value": 30.0,
        },
        {"city": "b", "metric": "temperature_c", "event_time": hour(0), "value": -2.0},
        {"city": "b", "metric": "temperature_c", "event_time": hour(1), "value": -5.0},
        {"city": "b", "metric": "humidity_pct", "event_time": hour(99), "value": 60.0},
        {"city": "B", "metric": "other"},
    ]
    current_df = readings(spark, rows)
    assert dashboards.kpi_cards(current_df, hour(24)).collect() == [
        ("B", 0, 0, 0),
        ("b", -2, 60, 0),
    ]
    assert dashboards.kpi_cards(current_df, hour(24), missing=None).collect()[1] == (
        "b",
        -2,
        60,
        None,
    )


def test_snapshot_cards_do_not_forward_fill(spark):
    rows = [
        {"metric": "humidity_pct", "event_time": hour(-1)},
        {"metric": "temperature_c", "value": 3.0},
    ]
    (card,) = dashboards.snapshot_cards(readings(spark, rows), hour(24)).collect()
    assert card == ("Aldby", hour(0), 3, None, None, None, False)


def test_trends_include_duplicates_and_sort_by_date_descending(spark):
    hourly_values = [(0, 1.5), (0, 1.5), (23, -1.0), (24, 0.0)]
    rows = [
        {"metric": "precipitation_mm", "event_time": hour(n), "value": value}
        for n, value in hourly_values
    ]
    chart_df = dashboards.daily_precipitation(readings(spark, rows))
    assert chart_df.collect() == [
        (hour(24).date(), "Aldby", 0),
        (hour(0).date(), "Aldby", 2),
    ]


def test_heat_map_cell_is_nan_for_missing_pollutant(spark):
    (cell,) = dashboards.air_quality_heat_map(
        readings(spark, [{"metric": "pm10"}])
    ).collect()
    assert math.isnan(cell.avg_pm2_5) and math.isnan(cell.avg_ozone)


def test_latest_readings_break_ties_by_city_and_value(spark):
    rows = [{"city": city, "value": value} for city in "ba" for value in (1.0, 2.0)] + [
        {"event_time": hour(-1)}
    ]
    latest_rows = dashboards.latest_pm25(readings(spark, rows), rows=3).collect()
    assert [(row.city, row.pm2_5) for row in latest_rows] == [
        ("a", 2),
        ("a", 1),
        ("b", 2),
    ]
