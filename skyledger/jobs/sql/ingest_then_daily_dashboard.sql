-- uses: payload_records
SELECT event_time::DATE AS day, city, avg(value) FILTER (metric = 'temperature_c') AS avg_temperature_c,
    sum(value) FILTER (metric = 'precipitation_mm') AS total_precipitation_mm
FROM (
    SELECT event_time, city, metric, value FROM hourly_weather_metrics
    UNION ALL SELECT event_time, city, metric, value::FLOAT FROM payload_records WHERE feed = 'hourly_weather'
)
WHERE metric IN ('temperature_c', 'precipitation_mm')
GROUP BY ALL
