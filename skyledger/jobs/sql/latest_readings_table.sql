-- uses: latest_hourly
SELECT city, metric, event_time, value, unit, ingested_at, copies,
    (year(event_time) * 100 + month(event_time))::INTEGER AS event_month
FROM latest_hourly
JOIN (SELECT city, metric, event_time, count(*) AS copies FROM hourly_weather_metrics GROUP BY ALL) USING (city,
    metric, event_time)
