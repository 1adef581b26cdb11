-- uses: latest_air
WITH RECURSIVE kept(city, metric, value, pass) AS (
    SELECT city, metric, value::DOUBLE, 0 FROM latest_air
    UNION ALL
    SELECT city, metric, value, pass + 1 FROM kept WHERE pass < 10
    QUALIFY abs(value - avg(value) OVER (PARTITION BY city, metric))
        <= 3.000000003 * stddev_pop(value) OVER (PARTITION BY city, metric)
),
passes AS (SELECT city, metric, pass, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS deviation FROM kept
    GROUP BY ALL)
SELECT city, metric, max(n) AS reading_count, min(n) AS kept_count, (count(DISTINCT n) - 1)::INTEGER AS rounds,
    arg_max(mean, pass) AS baseline, arg_max(deviation, pass) AS spread
FROM passes GROUP BY ALL
