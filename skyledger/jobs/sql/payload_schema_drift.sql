-- uses: opened_payloads
SELECT feed, api_field, coalesce(units ->> api_field, '') AS unit, metric IS NOT NULL AS listed,
    count(*) AS payload_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT feed, fetched_at, units, unnest(json_keys(members)) AS api_field FROM opened_payloads
    WHERE http_status = 200)
LEFT JOIN feed_fields USING (feed, api_field)
WHERE api_field NOT IN ('time', 'interval')
GROUP BY ALL
