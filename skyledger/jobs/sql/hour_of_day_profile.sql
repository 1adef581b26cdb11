-- uses: latest_hourly
SELECT city, metric, hour_of_day, n AS reading_count, sorted[(n + 3) // 4] AS p25, sorted[(n + 1) // 2] AS p50,
    sorted[(3 * n + 3) // 4] AS p75
FROM (
    SELECT city, metric, hour(event_time)::INTEGER AS hour_of_day, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM latest_hourly WHERE value <> -999 GROUP BY ALL
)
