-- uses: payload_times
SELECT fetch_id, feed, count(*) FILTER (is_inside) AS times_inside,
    count(*) FILTER (event_time < window_start) AS times_before,
    count(*) FILTER (event_time >= window_end) AS times_after,
    count(*) - count(event_time) AS times_bad,
    96 - count(DISTINCT event_time) FILTER (is_inside AND event_time = date_trunc('hour', event_time)) AS hours_missing
FROM (
    SELECT *, fetched_at::DATE - INTERVAL 3 DAY AS window_start, fetched_at::DATE + INTERVAL 1 DAY AS window_end,
        event_time >= window_start AND event_time < window_end AS is_inside
    FROM payload_times JOIN api_payloads USING (fetch_id) WHERE feed IN ('hourly_weather', 'air_quality')
)
GROUP BY ALL
