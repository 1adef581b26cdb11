SELECT 'current_weather_metrics' AS table_name, count(*) AS row_count FROM current_weather_metrics
UNION ALL SELECT 'hourly_weather_metrics', count(*) FROM hourly_weather_metrics
UNION ALL SELECT 'air_quality_metrics', count(*) FROM air_quality_metrics
