-- uses: valid_messages
SELECT city, metric, event_time, ingested_at, value FROM valid_messages WHERE topic = 'current_weather_raw'
QUALIFY row_number() OVER (PARTITION BY city, metric ORDER BY event_time DESC, ingested_at DESC, value DESC) = 1
