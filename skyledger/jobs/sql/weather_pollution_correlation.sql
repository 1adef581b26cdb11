-- uses: latest_hourly, latest_air
SELECT city, weather.metric AS weather_metric, air.metric AS pollutant, count(*) AS pair_count,
    CASE WHEN count(*) >= 24 AND count(DISTINCT weather.value) > 1 AND count(DISTINCT air.value) > 1
        THEN corr(weather.value, air.value)
    END AS correlation
FROM latest_hourly AS weather JOIN latest_air AS air USING (city, event_time)
WHERE weather.value <> -999 AND air.value <> -999
GROUP BY ALL
