-- uses: valid_messages
WITH arrivals AS (
    SELECT feed, runs.run_id, count(appended_at) AS arrived_count, min(appended_at) AS first_at,
        list(appended_at ORDER BY appended_at)[produced_count] AS completed_at
    FROM feed_runs AS runs LEFT JOIN valid_messages ON valid_messages.run_id = runs.run_id AND topic = feed || '_raw'
    WHERE state = 'published' AND produced_count > 0
    GROUP BY feed, runs.run_id, produced_count
)
SELECT *,
    CASE
        WHEN completed_at IS NULL THEN 'incomplete'
        WHEN completed_at <= first_at + INTERVAL 180 SECOND THEN 'on_time'
        ELSE 'overdue'
    END AS status
FROM arrivals
