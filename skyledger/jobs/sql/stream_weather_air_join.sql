-- uses: valid_messages
SELECT run_id, city, event_time, air.value AS pm2_5, wind.value AS wind_speed_kmh
FROM valid_messages AS air JOIN valid_messages AS wind USING (run_id, city, event_time)
WHERE air.topic = 'air_quality_raw' AND air.metric = 'pm2_5'
    AND wind.topic = 'hourly_weather_raw' AND wind.metric = 'wind_speed_kmh'
    AND abs(epoch_us(air.appended_at) - epoch_us(wind.appended_at)) <= 48 * 3600 * 1000000::BIGINT
