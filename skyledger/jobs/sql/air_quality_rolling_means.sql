-- uses: latest_air
SELECT city, metric, event_time, count(*) OVER period AS window_count,
    CASE WHEN count(*) OVER period >= needed THEN avg(value) OVER period END AS rolling_mean
FROM latest_air JOIN (VALUES ('pm2_5', 24, 18), ('ozone', 8, 6)) AS periods(metric, hours, needed) USING (metric)
WHERE value >= 0
WINDOW period AS (
    PARTITION BY city, metric ORDER BY event_time RANGE BETWEEN to_hours(hours) - INTERVAL 1 MICROSECOND PRECEDING
        AND CURRENT ROW
)
