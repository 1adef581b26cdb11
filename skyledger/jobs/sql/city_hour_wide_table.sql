-- uses: latest_hourly, latest_air
SELECT *
FROM (
    SELECT city, event_time,
        max(value) FILTER (metric = 'temperature_c') AS temperature_c,
        max(value) FILTER (metric = 'humidity_pct') AS humidity_pct,
        max(value) FILTER (metric = 'wind_speed_kmh') AS wind_speed_kmh,
        max(value) FILTER (metric = 'precipitation_mm') AS precipitation_mm,
        max(value) FILTER (metric = 'surface_pressure_hpa') AS surface_pressure_hpa
    FROM latest_hourly GROUP BY ALL
)
FULL JOIN (
    SELECT city, event_time,
        max(value) FILTER (metric = 'pm2_5') AS pm2_5,
        max(value) FILTER (metric = 'pm10') AS pm10,
        max(value) FILTER (metric = 'ozone') AS ozone,
        max(value) FILTER (metric = 'nitrogen_dioxide') AS nitrogen_dioxide,
        max(value) FILTER (metric = 'sulphur_dioxide') AS sulphur_dioxide
    FROM latest_air GROUP BY ALL
) USING (city, event_time)
