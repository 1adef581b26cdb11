-- uses: latest_hourly
SELECT *, CASE WHEN latest_total_mm > 0.01 THEN stored_total_mm / latest_total_mm END AS overcount_ratio
FROM (
    SELECT event_time::DATE AS day, city, count(*) AS stored_rows, sum(value) AS stored_total_mm
    FROM hourly_weather_metrics WHERE metric = 'precipitation_mm' GROUP BY ALL
)
JOIN (
    SELECT event_time::DATE AS day, city, count(*) AS latest_rows, sum(value) AS latest_total_mm
    FROM latest_hourly WHERE metric = 'precipitation_mm' GROUP BY ALL
) USING (day, city)
