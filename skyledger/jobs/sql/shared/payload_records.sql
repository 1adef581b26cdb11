-- The records of the payloads that are taken.
-- uses: vetted_payloads, candidates
SELECT feed, event_time, city, latitude, longitude, domain, metric, value, unit, source, fetched_at AS ingested_at,
    run_id
FROM vetted_payloads JOIN candidates USING (fetch_id)
WHERE reason IS NULL
