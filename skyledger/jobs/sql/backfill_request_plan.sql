-- uses: analytic_rows
WITH hours AS (
    SELECT DISTINCT replace(table_name, '_metrics', '') AS feed, city, metric, date_trunc('hour', event_time) AS hour
    FROM analytic_rows WHERE table_name <> 'current_weather_metrics'
),
gaps AS (
    SELECT *, hour + INTERVAL 1 HOUR AS gap_start,
        date_diff('hour', hour, lead(hour) OVER (PARTITION BY feed, city, metric ORDER BY hour)) - 1 AS missing
    FROM hours
)
SELECT feed, section, city, latitude, longitude, string_agg(DISTINCT api_field, ',' ORDER BY api_field) AS fields,
    'UTC' AS timezone, greatest(max(DATE '2026-03-01' - gap_start::DATE), 0)::INTEGER AS past_days, 1 AS forecast_days,
    sum(missing)::BIGINT AS missing_readings
FROM gaps JOIN feed_fields USING (feed, metric) JOIN cities USING (city)
WHERE missing > 0
GROUP BY feed, section, city, latitude, longitude
