-- uses: payload_records
SELECT date_trunc('second', event_time) AS event_time, city, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude,
    domain, metric, value::FLOAT AS value, coalesce(unit, '') AS unit, source,
    date_trunc('second', ingested_at) AS ingested_at,
        (year(event_time) * 100 + month(event_time))::INTEGER AS event_month
FROM payload_records WHERE feed = 'hourly_weather'
