-- uses: latest_current, latest_hourly
SELECT snapshot.city, snapshot.metric, snapshot.event_time, snapshot.value AS snapshot_value,
    hourly.event_time AS hourly_time,
    hourly.value AS hourly_value, snapshot.value::DOUBLE - hourly.value::DOUBLE AS difference
FROM latest_current AS snapshot
LEFT JOIN latest_hourly AS hourly
    ON hourly.city = snapshot.city AND hourly.metric = snapshot.metric
    AND hourly.event_time BETWEEN snapshot.event_time - INTERVAL 2 HOUR AND snapshot.event_time
QUALIFY row_number() OVER (PARTITION BY snapshot.city, snapshot.metric, snapshot.event_time
    ORDER BY hourly.event_time DESC) = 1
