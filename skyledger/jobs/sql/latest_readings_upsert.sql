-- uses: latest_air, valid_messages
WITH merged AS (
    FROM (
        SELECT city, metric, event_time, value, ingested_at FROM latest_air
        UNION ALL
        SELECT city, metric, date_trunc('second', event_time), value::FLOAT, date_trunc('second', ingested_at)
        FROM valid_messages WHERE topic = 'air_quality_raw'
    )
    QUALIFY row_number() OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at DESC, value DESC) = 1
)
SELECT merged.*,
    CASE
        WHEN old.value IS NULL THEN 'inserted'
        WHEN old.value <> merged.value OR old.ingested_at <> merged.ingested_at THEN 'updated'
        ELSE 'kept'
    END AS action
FROM merged LEFT JOIN latest_air AS old USING (city, metric, event_time)
