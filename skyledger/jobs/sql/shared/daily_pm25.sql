-- Mean PM2.5 per day and city over the newest copies, without negative values.
-- uses: latest_air
SELECT event_time::DATE AS day, city, avg(value) AS avg_pm2_5, count(*) AS readings
FROM latest_air WHERE metric = 'pm2_5' AND value >= 0 GROUP BY ALL
