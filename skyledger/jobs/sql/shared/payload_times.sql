-- Each entry of each successful payload's time axis; event_time is null where it cannot be read.
-- uses: opened_payloads
SELECT fetch_id, position,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(nullif(regexp_extract(text, '\+(\d\d:\d\d)$|(-\d\d:\d\d)$').ltrim('+'), '')::INTERVAL,
                INTERVAL 0 HOUR)
    END AS event_time
FROM (
    SELECT fetch_id, unnest(time_texts) AS text, generate_subscripts(time_texts, 1) AS position
    FROM opened_payloads WHERE http_status = 200
)
