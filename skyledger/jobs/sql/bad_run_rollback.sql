WITH stored AS (
    SELECT run_id, count(*) AS row_count, count(DISTINCT (city, metric, event_time)) AS readings
    FROM air_quality_lake GROUP BY ALL
),
bad AS (
    SELECT run_id FROM stored JOIN feed_runs USING (run_id)
    WHERE feed = 'air_quality' AND produced_count > 0 AND (readings < produced_count OR row_count >= 2 * produced_count)
),
lake AS (SELECT *, run_id IN (FROM bad) AS removed FROM air_quality_lake),
copies AS (
    SELECT city, metric, date_trunc('second', event_time) AS event_second,
        date_trunc('second', ingested_at) AS load_second, bool_and(removed) AS removed
    FROM lake GROUP BY ALL
),
analytic AS (
    SELECT *, date_trunc('second', event_time) AS event_second, date_trunc('second', ingested_at) AS load_second
    FROM air_quality_metrics
)
SELECT store, city, (year(event_time) * 100 + month(event_time))::INTEGER AS event_month, count(*) AS rows_before,
    count(*) FILTER (removed) AS rows_removed, count(*) FILTER (removed IS NOT TRUE) AS rows_after
FROM (
    SELECT 'lake' AS store, city, event_time, removed FROM lake
    UNION ALL
    SELECT 'analytic', city, event_time, removed
    FROM analytic LEFT JOIN copies USING (city, metric, event_second, load_second)
)
GROUP BY ALL
