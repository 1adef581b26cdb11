-- uses: daily_pm25
WITH covered AS (FROM daily_pm25 JOIN cities USING (city)),
pairs AS (
    SELECT donor.day, blank.city, donor.city AS donor_city,
        2 * 6371 * asin(sqrt(least(1, pow(sin(radians(donor.latitude - blank.latitude) / 2), 2)
            + cos(radians(blank.latitude)) * cos(radians(donor.latitude)) * pow(sin(radians(donor.longitude - blank.longitude) / 2), 2)))) AS distance_km,
        donor.avg_pm2_5
    FROM cities AS blank, covered AS donor
)
SELECT * FROM pairs ANTI JOIN covered USING (day, city)
WHERE distance_km <= 100
QUALIFY row_number() OVER (PARTITION BY day, city ORDER BY round(distance_km, 9), donor_city) = 1
