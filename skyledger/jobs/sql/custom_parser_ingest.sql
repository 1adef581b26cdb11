-- uses: candidates
SELECT event_time::DATE::TIMESTAMP AS event_time, city, latitude, longitude, 'weather' AS domain,
    'temperature_range_c' AS metric, max(value) - min(value) AS value, unit, 'meteo-api' AS source,
    fetched_at AS ingested_at, run_id
FROM candidates JOIN api_payloads USING (fetch_id) JOIN cities USING (city)
WHERE feed = 'hourly_weather' AND api_field = 'temperature_2m' AND value IS NOT NULL AND event_time IS NOT NULL
GROUP BY fetch_id, candidates.event_time::DATE, city, latitude, longitude, unit, fetched_at, run_id
