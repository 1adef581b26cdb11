SELECT event_time::DATE AS day, city,
    coalesce(avg(value) FILTER (metric = 'pm2_5'), 'NaN') AS avg_pm2_5,
    coalesce(avg(value) FILTER (metric = 'ozone'), 'NaN') AS avg_ozone
FROM air_quality_metrics GROUP BY ALL ORDER BY day DESC, city
