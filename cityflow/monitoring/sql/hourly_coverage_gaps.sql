WITH covered (table_name, source_key, measure, clock_hour) AS (
    SELECT 'raw_weather', location_city, 'temperature_2m', date_trunc('hour', forecast_date)
    FROM raw_weather
    WHERE temperature_2m IS NOT NULL
    UNION
    SELECT 'raw_air_quality', location_id::VARCHAR, parameter, date_trunc('hour', measured_at)
    FROM {{stg_air_quality}}
)
SELECT table_name, source_key, measure,
    lag(clock_hour) OVER (PARTITION BY table_name, source_key, measure ORDER BY clock_hour)
        + INTERVAL 1 HOUR AS first_missing,
    clock_hour - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', first_missing, clock_hour) AS missing_hours
FROM covered
QUALIFY missing_hours > 0
