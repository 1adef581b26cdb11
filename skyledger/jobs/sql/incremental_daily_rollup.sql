-- uses: valid_messages
SELECT event_time::DATE AS day, city, metric, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS avg_value, bool_or(is_message) AS refreshed
FROM (
    SELECT event_time, city, metric, value, false AS is_message FROM hourly_weather_metrics
    UNION ALL SELECT event_time, city, metric, value::FLOAT, true FROM valid_messages WHERE topic = 'hourly_weather_raw'
)
GROUP BY ALL
