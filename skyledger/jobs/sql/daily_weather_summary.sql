-- uses: latest_hourly
SELECT event_time::DATE AS day, city,
    count(*) FILTER (metric = 'temperature_c') AS temperature_readings,
    min(value) FILTER (metric = 'temperature_c') AS min_temperature_c,
    avg(value) FILTER (metric = 'temperature_c') AS avg_temperature_c,
    max(value) FILTER (metric = 'temperature_c') AS max_temperature_c,
    avg(value) FILTER (metric = 'humidity_pct') AS avg_humidity_pct,
    max(value) FILTER (metric = 'wind_speed_kmh') AS max_wind_speed_kmh,
    sum(value) FILTER (metric = 'precipitation_mm') AS total_precipitation_mm
FROM latest_hourly WHERE value <> -999 GROUP BY ALL
