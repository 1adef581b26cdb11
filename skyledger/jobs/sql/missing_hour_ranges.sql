-- uses: analytic_rows
WITH hours AS (
    SELECT DISTINCT table_name, city, metric, date_trunc('hour', event_time) AS present
    FROM analytic_rows WHERE table_name <> 'current_weather_metrics'
),
gaps AS (
    SELECT table_name, city, metric, present + INTERVAL 1 HOUR AS gap_start,
        lead(present) OVER (PARTITION BY table_name, city, metric ORDER BY present) - INTERVAL 1 HOUR AS gap_end
    FROM hours
)
SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS missing_hours,
    (DATE '2026-03-01' - gap_start::DATE)::INTEGER AS past_days
FROM gaps WHERE gap_end >= gap_start
