SELECT event_time::DATE AS day, city, sum(value) AS total_precipitation_mm
FROM hourly_weather_metrics WHERE metric = 'precipitation_mm'
GROUP BY ALL ORDER BY day DESC, city
