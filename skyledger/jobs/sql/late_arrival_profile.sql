-- uses: analytic_rows
SELECT table_name, event_month, (ingested_at::DATE - event_time::DATE)::INTEGER AS lag_days, count(*) AS row_count,
    count(*) FILTER (date_trunc('month', ingested_at) > date_trunc('month', event_time)) AS after_month_end,
    count(*) FILTER (copy_no = 1) AS first_arrivals
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, city, metric, event_time ORDER BY ingested_at) AS copy_no
    FROM analytic_rows
)
GROUP BY ALL
