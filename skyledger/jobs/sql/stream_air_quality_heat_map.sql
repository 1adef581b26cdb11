-- uses: valid_messages
SELECT event_time::DATE AS day, city,
    coalesce(avg(value) FILTER (metric = 'pm2_5'), 'NaN') AS avg_pm2_5,
    coalesce(avg(value) FILTER (metric = 'ozone'), 'NaN') AS avg_ozone
FROM (
    FROM valid_messages WHERE topic = 'air_quality_raw'
    QUALIFY row_number() OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at DESC, value DESC) = 1
)
GROUP BY ALL
