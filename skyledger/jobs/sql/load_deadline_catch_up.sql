-- uses: valid_messages
WITH runs AS (
    FROM feed_runs WHERE state = 'published' AND produced_count > 0
    QUALIFY row_number() OVER (PARTITION BY feed, run_id ORDER BY run_no DESC) = 1
),
counted AS (
    SELECT feed, runs.run_id, produced_count,
        least(count(topic) FILTER (appended_at < started_at + INTERVAL 180 SECOND), produced_count) AS in_time_count,
        least(count(topic), produced_count) AS loaded_count
    FROM runs LEFT JOIN valid_messages AS sent ON topic = feed || '_raw' AND sent.run_id = runs.run_id
    GROUP BY feed, runs.run_id, produced_count
)
SELECT *,
    CASE produced_count WHEN in_time_count THEN 'on_time' WHEN loaded_count THEN 'caught_up' ELSE 'open' END AS status
FROM counted
