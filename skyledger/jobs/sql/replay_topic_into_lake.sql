-- uses: valid_messages
SELECT event_time, city, latitude, longitude, domain, metric, value, unit, source, ingested_at, run_id
FROM valid_messages ANTI JOIN air_quality_lake USING (run_id, city, metric, event_time)
WHERE topic = 'air_quality_raw'
QUALIFY row_number() OVER (PARTITION BY run_id, city, metric, event_time ORDER BY appended_at, partition_no,
    msg_offset) = 1
