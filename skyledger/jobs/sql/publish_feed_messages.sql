-- uses: payload_records
SELECT feed, run_id, feed || '_raw' AS topic, count(city) AS produced_count, count(DISTINCT city) AS key_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT DISTINCT feed, run_id FROM api_payloads WHERE feed IN (SELECT feed FROM feed_fields))
LEFT JOIN payload_records USING (feed, run_id)
GROUP BY feed, run_id
