-- uses: vetted_payloads
WITH per_city AS (
    SELECT feed, fetched_at::DATE AS day, city, count(*) AS requests,
        count(*) FILTER (reason = 'http_error') AS http_errors, count(*) FILTER (reason <> 'http_error') AS bad_answers
    FROM vetted_payloads
    WHERE reason IS NULL OR reason NOT IN ('unknown_feed', 'unknown_city')
    GROUP BY ALL
)
SELECT feed, day, sum(requests)::BIGINT AS requests, sum(http_errors)::BIGINT AS http_errors,
    sum(bad_answers)::BIGINT AS bad_answers, count(*) AS cities_asked,
    count(*) FILTER (per_city.http_errors + per_city.bad_answers = per_city.requests) AS cities_without_data
FROM per_city GROUP BY feed, day
