-- uses: narrowed_lake
SELECT *, (year(event_time) * 100 + month(event_time))::INTEGER AS event_month
FROM (
    FROM narrowed_lake
    EXCEPT SELECT event_time, city, latitude, longitude, domain, metric, value, unit, source, ingested_at
        FROM air_quality_metrics
)
