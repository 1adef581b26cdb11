-- uses: valid_messages
SELECT topic, run_id, produced_count, coalesce(arrived, 0) AS arrived_count, coalesce(readings, 0) AS distinct_count,
    CASE
        WHEN state IS NULL THEN 'unlogged'
        WHEN produced_count IS NULL THEN 'unfinished'
        WHEN arrived_count < produced_count THEN 'short'
        WHEN arrived_count > produced_count THEN 'surplus'
        ELSE 'complete'
    END AS status
FROM (
    SELECT topic, run_id, count(*) AS arrived, count(DISTINCT (city, metric, event_time)) AS readings
    FROM valid_messages GROUP BY ALL
)
FULL JOIN (SELECT *, feed || '_raw' AS topic FROM feed_runs) USING (topic, run_id)
WHERE arrived IS NOT NULL OR state = 'published'
