-- The non-null values of registered fields that have an entry of the time axis at their position.
-- uses: opened_payloads, payload_times
WITH series AS (
    SELECT fetch_id, api_field, metric, domain, source, coalesce(units ->> api_field, '') AS unit,
        CASE WHEN section = 'current' THEN [members ->> api_field] ELSE (members -> api_field) ->> '$[*]' END AS texts
    FROM opened_payloads JOIN feed_fields USING (feed, section)
),
entries AS (SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1) AS position FROM series)
SELECT *, CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN text::DOUBLE END AS value
FROM entries JOIN payload_times USING (fetch_id, position)
WHERE text IS NOT NULL
