-- uses: narrowed_lake
WITH analytic AS (SELECT event_time, city, latitude, longitude, domain, metric, value, unit, source, ingested_at
    FROM air_quality_metrics),
tagged AS (
    SELECT 'analytic' AS tag, * FROM analytic
    UNION ALL SELECT 'lake', * FROM narrowed_lake
    UNION ALL SELECT 'only analytic', * FROM (FROM analytic EXCEPT ALL FROM narrowed_lake)
    UNION ALL SELECT 'only lake', * FROM (FROM narrowed_lake EXCEPT ALL FROM analytic)
)
SELECT city, ingested_at::DATE AS load_day, count(*) FILTER (tag = 'analytic') AS analytic_rows,
    count(*) FILTER (tag = 'lake') AS lake_rows, count(*) FILTER (tag = 'only analytic') AS only_analytic,
    count(*) FILTER (tag = 'only lake') AS only_lake, count(*) FILTER (tag LIKE 'only%') = 0 AS in_sync
FROM tagged GROUP BY ALL
