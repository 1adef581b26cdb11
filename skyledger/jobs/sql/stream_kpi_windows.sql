-- uses: valid_messages
SELECT city, time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(back) AS window_start,
    coalesce(max(value) FILTER (metric = 'temperature_c'), 0)::DOUBLE AS temperature_c,
    coalesce(max(value) FILTER (metric = 'humidity_pct'), 0)::DOUBLE AS humidity_pct,
    coalesce(max(value) FILTER (metric = 'wind_speed_kmh'), 0)::DOUBLE AS wind_speed_kmh
FROM valid_messages, range(0, 24, 6) AS steps(back) WHERE topic = 'current_weather_raw' GROUP BY ALL
