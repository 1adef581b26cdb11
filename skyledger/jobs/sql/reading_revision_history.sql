WITH loads AS (SELECT city, metric, event_time, ingested_at, max(value) AS value FROM air_quality_metrics GROUP BY ALL),
changes AS (
    FROM loads QUALIFY value IS DISTINCT FROM lag(value)
        OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at)
)
SELECT city, metric, event_time, (row_number() OVER reading)::INTEGER AS version_no, value, ingested_at AS valid_from,
    lead(ingested_at) OVER reading AS valid_to
FROM changes WINDOW reading AS (PARTITION BY city, metric, event_time ORDER BY ingested_at)
