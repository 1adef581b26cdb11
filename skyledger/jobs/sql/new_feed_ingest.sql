-- uses: payload_records
SELECT * FROM payload_records WHERE feed NOT IN ('current_weather', 'hourly_weather', 'air_quality')
