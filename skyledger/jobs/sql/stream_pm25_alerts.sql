-- uses: valid_messages
SELECT city, event_time::DATE AS day, min(appended_at) AS raised_at, min(event_time) AS first_event_time,
    count(DISTINCT event_time) AS hours_over, max(value) AS peak_value
FROM valid_messages WHERE topic = 'air_quality_raw' AND metric = 'pm2_5' AND value > 55 GROUP BY ALL
