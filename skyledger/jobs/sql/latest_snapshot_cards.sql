-- uses: latest_current
SELECT city, event_time AS snapshot_time,
    max(value) FILTER (metric = 'temperature_c') AS temperature_c,
    max(value) FILTER (metric = 'humidity_pct') AS humidity_pct,
    max(value) FILTER (metric = 'wind_speed_kmh') AS wind_speed_kmh,
    max(value) FILTER (metric = 'precipitation_mm') AS precipitation_mm,
    event_time < TIMESTAMP '2026-02-27 12:00:00' AS stale
FROM (
    SELECT * FROM latest_current WHERE event_time <= TIMESTAMP '2026-02-28 12:00:00'
    QUALIFY event_time = max(event_time) OVER (PARTITION BY city)
)
GROUP BY city, event_time
