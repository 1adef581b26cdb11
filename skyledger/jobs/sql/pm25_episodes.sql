-- uses: latest_air
WITH marked AS (
    SELECT *, coalesce(event_time <= lag(event_time) OVER (PARTITION BY city ORDER BY event_time) + INTERVAL 3 HOUR,
        false) AS goes_on
    FROM latest_air WHERE metric = 'pm2_5' AND value > 35
),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY city ORDER BY event_time) AS episode
    FROM marked)
SELECT city, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS reading_count,
    max(value) AS peak_value,
    first(event_time ORDER BY value DESC, event_time) AS peak_time, avg(value) AS avg_value
FROM numbered GROUP BY city, episode HAVING count(*) >= 6
