-- uses: latest_hourly
WITH marked AS (
    SELECT *, coalesce(value = lag(value) OVER series AND event_time = lag(event_time) OVER series + INTERVAL 1 HOUR,
        false) AS goes_on
    FROM latest_hourly WHERE metric <> 'precipitation_mm'
    WINDOW series AS (PARTITION BY city, metric ORDER BY event_time)
),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY city, metric ORDER BY event_time) AS stretch
    FROM marked)
SELECT city, metric, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reading_count,
    max(value) AS value
FROM numbered GROUP BY city, metric, stretch HAVING count(*) >= 8
