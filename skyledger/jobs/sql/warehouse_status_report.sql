-- uses: analytic_rows, decoded_messages
WITH names(table_name) AS (VALUES ('current_weather_metrics'), ('hourly_weather_metrics'), ('air_quality_metrics')),
pending AS (
    SELECT table_name, city, date_trunc('second', ingested_at) AS ingested_at, reason
    FROM decoded_messages LEFT JOIN consumer_offsets USING (topic, partition_no)
    JOIN names ON topic = replace(table_name, '_metrics', '_raw')
    WHERE coalesce(msg_offset >= committed_offset, true)
),
held AS (
    SELECT table_name, city, count(*) AS row_count, max(ingested_at) AS last_load
    FROM (FROM analytic_rows UNION ALL BY NAME FROM pending WHERE reason IS NULL) GROUP BY ALL
)
SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count, max(last_load) AS last_ingested_at,
    (SELECT count(reason) FROM pending WHERE pending.table_name = names.table_name) AS dead_letters,
    count(cities.city) FILTER (last_load >= '2026-03-02') AS fresh_cities,
    count(cities.city) FILTER (last_load < '2026-03-02') AS stale_cities,
    (SELECT count(*) FROM cities) - count(cities.city) AS never_cities
FROM names LEFT JOIN held USING (table_name) LEFT JOIN cities ON cities.city = held.city
GROUP BY table_name
