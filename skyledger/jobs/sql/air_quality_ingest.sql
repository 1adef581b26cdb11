-- uses: payload_records
SELECT * EXCLUDE (feed) FROM payload_records WHERE feed = 'air_quality'
