-- uses: analytic_rows
SELECT table_name, city, listed IS NOT NULL AS registered, last_ingested_at, last_event_time,
    coalesce(metrics, 0) AS metric_count,
    CASE
        WHEN last_ingested_at IS NULL THEN 'never'
        WHEN last_ingested_at < TIMESTAMP '2026-02-28' THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM (
    SELECT table_name, city, max(ingested_at) AS last_ingested_at, max(event_time) AS last_event_time,
        count(DISTINCT metric) AS metrics
    FROM analytic_rows GROUP BY ALL
)
FULL JOIN (
    SELECT unnest(['current_weather_metrics', 'hourly_weather_metrics', 'air_quality_metrics']) AS table_name, city,
        true AS listed
    FROM cities
) USING (table_name, city)
