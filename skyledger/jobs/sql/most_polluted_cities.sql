-- uses: daily_pm25
WITH ranked AS (
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY avg_pm2_5 DESC, city))::INTEGER AS place, city, avg_pm2_5
    FROM daily_pm25 WHERE readings >= 18
)
SELECT today.*, yesterday.place AS previous_place
FROM ranked AS today LEFT JOIN ranked AS yesterday ON yesterday.city = today.city AND yesterday.day = today.day - 1
WHERE today.place <= 10
