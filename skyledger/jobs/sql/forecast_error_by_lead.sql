WITH actuals AS (
    SELECT city, metric, event_time, value::DOUBLE AS actual FROM hourly_weather_metrics
    WHERE value <> -999 AND event_time <= ingested_at
    QUALIFY row_number() OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at DESC, value DESC) = 1
),
forecasts AS (
    SELECT DISTINCT city, metric, event_time, ingested_at, value FROM hourly_weather_metrics
    WHERE value <> -999 AND event_time > ingested_at
)
SELECT metric, ceil(epoch(event_time - ingested_at) / 3600)::INTEGER AS lead_hours, count(*) AS pair_count,
    avg(value - actual) AS bias, avg(abs(value - actual)) AS mae, sqrt(avg(pow(value - actual, 2))) AS rmse
FROM forecasts JOIN actuals USING (city, metric, event_time) GROUP BY ALL
