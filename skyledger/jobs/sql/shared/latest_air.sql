-- The newest copy of each reading of air_quality_metrics.
SELECT * FROM air_quality_metrics
QUALIFY row_number() OVER (PARTITION BY city, metric, event_time ORDER BY ingested_at DESC, value DESC, unit DESC) = 1
