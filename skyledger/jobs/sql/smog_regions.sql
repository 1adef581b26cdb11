-- uses: daily_pm25
WITH RECURSIVE polluted AS (FROM daily_pm25 JOIN cities USING (city) WHERE avg_pm2_5 > 25),
links AS (
    SELECT day, a.city, b.city AS neighbour FROM polluted AS a JOIN polluted AS b USING (day)
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2),
            2)))) <= 75
),
reached(day, city, other) AS (
    SELECT day, city, city FROM polluted
    UNION
    SELECT reached.day, reached.city, neighbour FROM reached JOIN links ON links.day = reached.day
        AND links.city = other
)
SELECT day, city, min(other) AS region, count(*) AS region_size FROM reached GROUP BY ALL
