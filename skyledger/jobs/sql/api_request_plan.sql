SELECT feed, section, city, latitude, longitude, fields, 'UTC' AS timezone,
    CASE WHEN section = 'hourly' THEN 3 END AS past_days,
    CASE WHEN section = 'hourly' THEN 1 END AS forecast_days,
    CASE WHEN section = 'hourly' THEN TIMESTAMP '2026-03-06' END AS window_start,
    CASE WHEN section = 'hourly' THEN TIMESTAMP '2026-03-10' END AS window_end
FROM cities, (SELECT feed, section, string_agg(api_field, ',' ORDER BY api_field) AS fields FROM feed_fields
    GROUP BY ALL)
