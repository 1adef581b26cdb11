-- uses: payload_records
SELECT feed || '_raw' AS topic, city AS msg_key, metric, count(*) AS message_count, count(DISTINCT run_id) AS run_count,
    max(event_time) AS last_event_time, max(value) AS max_value
FROM payload_records GROUP BY ALL
