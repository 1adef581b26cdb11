SELECT event_time::DATE AS day, city, avg(value) AS avg_temperature_c
FROM hourly_weather_metrics WHERE metric = 'temperature_c'
GROUP BY ALL ORDER BY day DESC, city
