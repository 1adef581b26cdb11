WITH known AS (
    FROM air_quality_lake WHERE ingested_at <= TIMESTAMP '2026-02-25 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at DESC, value DESC,
        run_id DESC) = 1
),
newest AS (
    FROM air_quality_lake
    QUALIFY row_number() OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at DESC, value DESC,
        run_id DESC) = 1
)
SELECT city, metric, event_time, known.value, known.ingested_at, known.run_id,
    event_time > known.ingested_at AS is_forecast, known.value <> newest.value AS revised
FROM known JOIN newest USING (city, metric, event_time)
