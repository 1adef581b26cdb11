-- Every payload with the reason why it yields no records, if it yields none.
-- uses: opened_payloads, candidates
SELECT fetch_id, feed, run_id, city, fetched_at, latitude, longitude,
    CASE
        WHEN section IS NULL THEN 'unknown_feed'
        WHEN latitude IS NULL THEN 'unknown_city'
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN NOT is_object THEN 'bad_json'
        WHEN coalesce(len(time_texts), 0) = 0 THEN 'no_time'
        WHEN found IS NULL THEN 'no_values'
        WHEN numbers < found THEN 'bad_value'
        WHEN times < found THEN 'bad_time'
    END AS reason
FROM opened_payloads
LEFT JOIN cities USING (city)
LEFT JOIN (
    SELECT fetch_id, count(*) AS found, count(value) AS numbers, count(event_time) AS times FROM candidates GROUP BY ALL
) USING (fetch_id)
