-- uses: analytic_rows, payload_records
SELECT table_name, event_month, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after
FROM (
    SELECT table_name, event_month, false AS added FROM analytic_rows
    UNION ALL
    SELECT feed || '_metrics', (year(event_time) * 100 + month(event_time))::INTEGER, true
    FROM payload_records WHERE feed IN ('current_weather', 'hourly_weather', 'air_quality')
)
GROUP BY ALL
