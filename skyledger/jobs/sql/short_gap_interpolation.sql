-- uses: latest_hourly
WITH gaps AS (
    SELECT city, metric, event_time, value::DOUBLE AS first, (lead(value) OVER series)::DOUBLE AS last,
        date_diff('hour', event_time, lead(event_time) OVER series) - 1 AS gap_hours
    FROM latest_hourly WHERE metric <> 'precipitation_mm' AND value <> -999
        AND event_time = date_trunc('hour', event_time)
    WINDOW series AS (PARTITION BY city, metric ORDER BY event_time)
),
filled AS (
    SELECT *, first + (last - first) * step / (gap_hours + 1) AS exact
    FROM gaps, range(1, 7) AS steps(step) WHERE gap_hours <= 6 AND step <= gap_hours
)
SELECT city, metric, event_time + to_hours(step) AS event_time, CASE WHEN abs(exact) < 1e-9 THEN 0
    ELSE exact END AS value,
    gap_hours::INTEGER AS gap_hours
FROM filled
