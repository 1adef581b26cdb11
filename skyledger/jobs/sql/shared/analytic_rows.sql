-- The rows of all analytic tables, each with its table's name and its month.
SELECT *, (year(event_time) * 100 + month(event_time))::INTEGER AS event_month
FROM (
    SELECT 'current_weather_metrics' AS table_name, * FROM current_weather_metrics
    UNION ALL SELECT 'hourly_weather_metrics', * FROM hourly_weather_metrics
    UNION ALL SELECT 'air_quality_metrics', * FROM air_quality_metrics
)
