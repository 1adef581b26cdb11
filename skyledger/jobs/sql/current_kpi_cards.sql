SELECT city,
    coalesce(max(value) FILTER (metric = 'temperature_c'), 0)::FLOAT AS temperature_c,
    coalesce(max(value) FILTER (metric = 'humidity_pct'), 0)::FLOAT AS humidity_pct,
    coalesce(max(value) FILTER (metric = 'wind_speed_kmh'), 0)::FLOAT AS wind_speed_kmh
FROM current_weather_metrics WHERE event_time >= TIMESTAMP '2026-02-27 12:00:00'
GROUP BY city ORDER BY city
