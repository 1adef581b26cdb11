"""Precompute dashboard charts as small tables so BI tools never have to scan the readings."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from skyledger.functions.times import DAY
from skyledger.maintenance.months import read_range
from skyledger.plans import dashboards
from skyledger.session import run_concurrently
from skyledger.sources.feeds import AIR_QUALITY, CURRENT_WEATHER, HOURLY_WEATHER
from skyledger.stores.layouts import Layout
from skyledger.stores.table import Table
from skyledger.stores.warehouse import Warehouse


def refresh_charts(
    warehouse: Warehouse, as_of: datetime, since: datetime | None = None
) -> dict[str, Table]:
    """Rebuild the five chart tables and return them by name. Readers see each old table until its rebuild completes.

    If ``since`` is given, trends start at that time and earlier month partitions are pruned.
    """
    current = read_range(warehouse.analytic(CURRENT_WEATHER.topic), as_of - DAY)
    hourly = read_range(warehouse.analytic(HOURLY_WEATHER.topic), since)
    air_quality = read_range(warehouse.analytic(AIR_QUALITY.topic), since)
    charts = {
        "chart_kpi_cards": dashboards.kpi_cards(current, as_of),
        "chart_daily_temperature": dashboards.daily_temperature(hourly),
        "chart_daily_precipitation": dashboards.daily_precipitation(hourly),
        "chart_latest_pm25": dashboards.latest_pm25(air_quality),
        "chart_air_quality": dashboards.air_quality_heat_map(air_quality),
    }
    tables = {
        name: warehouse.table(name, Layout(dict(df.dtypes), shuffled=False))
        for name, df in charts.items()
    }
    run_concurrently(
        warehouse.spark,
        [partial(tables[name].replace_partitions, df) for name, df in charts.items()],
    )
    return tables
