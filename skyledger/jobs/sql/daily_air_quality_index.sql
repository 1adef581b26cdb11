-- uses: latest_air
WITH limits(metric, precedence, bounds) AS (
    VALUES ('pm2_5', 1, [10, 20, 25, 50, 75]), ('pm10', 2, [20, 40, 50, 100, 150]),
        ('ozone', 3, [50, 100, 130, 240, 380]), ('nitrogen_dioxide', 4, [40, 90, 120, 230, 340]),
        ('sulphur_dioxide', 5, [100, 200, 350, 500, 750])
),
levels AS (
    SELECT event_time::DATE AS day, city, metric, precedence, hour(event_time) AS clock_hour,
        1 + len(list_filter(bounds, lambda bound: value > bound)) AS level
    FROM latest_air JOIN limits USING (metric) WHERE value >= 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY day, city, metric, level) AS readings FROM levels)
SELECT day, city, max(level)::INTEGER AS index_level,
    first(metric ORDER BY level DESC, readings DESC, precedence) AS main_pollutant,
    count(DISTINCT clock_hour) FILTER (level >= 4) AS poor_hours, count(DISTINCT metric) AS pollutant_count
FROM counted GROUP BY ALL
