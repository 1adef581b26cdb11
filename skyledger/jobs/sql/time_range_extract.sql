-- uses: analytic_rows
SELECT table_name, event_time, city, metric, value, unit, ingested_at FROM analytic_rows
WHERE event_time >= TIMESTAMP '2026-01-30 06:00:00' AND event_time < TIMESTAMP '2026-02-02 06:00:00'
