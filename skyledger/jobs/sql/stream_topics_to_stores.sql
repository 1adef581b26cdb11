-- uses: valid_messages
SELECT topic, event_time, city, latitude, longitude, domain, metric, value, unit, source, ingested_at, run_id
    FROM valid_messages
