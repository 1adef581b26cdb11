-- uses: opened_payloads
SELECT feed, api_field, count(hours) AS payload_count,
    count(hours) - count(texts) AS absent_count,
    count(*) FILTER (len(texts) < hours) AS short_count,
    count(*) FILTER (len(texts) > hours) AS long_count,
    coalesce(sum(list_count(texts[:hours])), 0)::BIGINT AS filled_values,
    coalesce(sum(hours - coalesce(list_count(texts[:hours]), 0)), 0)::BIGINT AS missing_values
FROM (
    SELECT feed, api_field, len(time_texts) AS hours,
        CASE WHEN json_type(members -> api_field) = 'ARRAY' THEN (members -> api_field) ->> '$[*]' END AS texts
    FROM feed_fields
    LEFT JOIN (SELECT * FROM opened_payloads WHERE http_status = 200 AND len(time_texts) > 0) USING (feed, section)
    WHERE section = 'hourly'
)
GROUP BY ALL
