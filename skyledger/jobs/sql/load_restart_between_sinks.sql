-- uses: valid_messages
SELECT city, metric, event_time::DATE AS day, count(*) AS analytic_rows, count(*) AS lake_rows,
    max(value) AS lake_max_value
FROM valid_messages WHERE topic = 'air_quality_raw' GROUP BY ALL
