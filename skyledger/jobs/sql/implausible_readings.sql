-- uses: analytic_rows
SELECT table_name, city, metric, event_time, ingested_at, value,
    CASE WHEN value = -999 THEN 'sentinel' WHEN value < low THEN 'too_low' ELSE 'too_high' END AS reason
FROM analytic_rows
JOIN (
    VALUES ('temperature_c', -90, 60), ('humidity_pct', 0, 100), ('wind_speed_kmh', 0, 400),
        ('precipitation_mm', 0, 400),
        ('surface_pressure_hpa', 300, 1100), ('pm2_5', 0, 2000), ('pm10', 0, 2000), ('ozone', 0, 2000),
        ('nitrogen_dioxide', 0, 2000), ('sulphur_dioxide', 0, 2000)
) AS ranges(metric, low, high) USING (metric)
WHERE value NOT BETWEEN low AND high
