SELECT run_id, state, produced_count, coalesce(stored, 0) AS stored_count, coalesce(readings, 0) AS distinct_count,
    CASE
        WHEN state IS NULL THEN 'unlogged'
        WHEN produced_count IS NULL THEN 'unfinished'
        WHEN stored_count = 0 AND produced_count > 0 THEN 'missing'
        WHEN distinct_count < produced_count THEN 'short'
        WHEN stored_count > produced_count THEN 'surplus'
        ELSE 'complete'
    END AS status
FROM (SELECT run_id, count(*) AS stored, count(DISTINCT (city, metric, event_time)) AS readings FROM air_quality_lake
    GROUP BY ALL)
FULL JOIN (SELECT * FROM feed_runs WHERE feed = 'air_quality' AND state IN ('success', 'failed')) USING (run_id)
