SELECT city, domain, count(*) FILTER (is_old) AS archived_rows, count(*) FILTER (NOT is_old) AS live_rows,
    max(event_time) FILTER (is_old) AS last_archived_time, min(event_time) FILTER (NOT is_old) AS first_live_time
FROM (SELECT *, event_time < TIMESTAMP '2026-02-01' AS is_old FROM air_quality_lake)
GROUP BY ALL
