SELECT event_time, city, value AS pm2_5 FROM air_quality_metrics WHERE metric = 'pm2_5'
ORDER BY event_time DESC, city, value DESC LIMIT 3000
