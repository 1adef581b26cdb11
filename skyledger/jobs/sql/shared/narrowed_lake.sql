-- The air-quality lake at the precision of the analytic table.
SELECT date_trunc('second', event_time) AS event_time, city, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude,
    domain, metric, value::FLOAT AS value, coalesce(unit, '') AS unit, source,
    date_trunc('second', ingested_at) AS ingested_at
FROM air_quality_lake
