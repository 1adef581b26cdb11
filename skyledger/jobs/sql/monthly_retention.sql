-- uses: analytic_rows
SELECT table_name, event_month, count(*) AS rows_before, event_month < 202602 AS dropped,
    count(*) FILTER (event_month >= 202602) AS rows_after
FROM analytic_rows GROUP BY table_name, event_month
