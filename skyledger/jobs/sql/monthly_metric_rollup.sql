-- uses: latest_air
SELECT CASE grouping(event_month, city) WHEN 0 THEN 'city' WHEN 1 THEN 'month' ELSE 'all' END AS level, metric,
    event_month, city,
    count(*) AS reading_count, count(DISTINCT city) AS city_count, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT *, (year(event_time) * 100 + month(event_time))::INTEGER AS event_month FROM latest_air WHERE value >= 0)
GROUP BY metric, ROLLUP (event_month, city)
