WITH latest AS (
    SELECT city, event_time, event_time > ingested_at AS is_forecast, value::DOUBLE AS value FROM hourly_weather_metrics
    WHERE metric = 'temperature_c' AND unit = '°C' AND value BETWEEN -90 AND 60
    QUALIFY row_number() OVER (PARTITION BY city, event_time, is_forecast ORDER BY ingested_at DESC, value DESC) = 1
),
pairs AS (
    SELECT city, forecast.value AS x, actual.value AS y,
        regr_slope(y, x) OVER (PARTITION BY city) AS slope, regr_intercept(y, x) OVER (PARTITION BY city) AS intercept
    FROM latest AS forecast JOIN latest AS actual USING (city, event_time)
    WHERE forecast.is_forecast AND NOT actual.is_forecast
)
SELECT city, count(*) AS pair_count, max(slope) AS slope, max(intercept) AS intercept,
    sqrt(avg(pow(y - x, 2))) AS rmse_before,
    sqrt(avg(pow(y - pairs.intercept - pairs.slope * x, 2))) AS rmse_after
FROM pairs GROUP BY city HAVING count(*) >= 24 AND count(DISTINCT x) > 1
