SELECT city, metric, event_time, ingested_at, unit AS stored_unit, stored_value, fixed AS value,
    CASE WHEN unit = '' THEN 'assumed' WHEN fixed IS NULL THEN 'unknown' ELSE 'converted' END AS status
FROM (
    SELECT *, value AS stored_value,
        CASE
            WHEN unit = '' THEN value::DOUBLE
            WHEN metric = 'temperature_c' AND unit = '°F' THEN (value::DOUBLE - 32) * 5 / 9
            WHEN metric = 'wind_speed_kmh' AND unit = 'mph' THEN value::DOUBLE * 1.609344
            WHEN metric = 'wind_speed_kmh' AND unit = 'm/s' THEN value::DOUBLE * 3.6
        END AS fixed
    FROM hourly_weather_metrics
    WHERE (metric = 'temperature_c' AND unit <> '°C') OR (metric = 'wind_speed_kmh' AND unit <> 'km/h')
)
