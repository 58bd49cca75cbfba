SELECT table_name, source_key,
    max(ingested_at) AS last_ingested_at,
    count(DISTINCT ingested_at::DATE) AS load_days,
    (epoch_us(TIMESTAMPTZ '2026-03-08 00:00:00+00') - epoch_us(last_ingested_at)) / 3.6e9
        AS age_hours,
    age_hours > 24 AS is_stale
FROM (
    SELECT 'raw_weather' AS table_name, location_city AS source_key, ingested_at FROM raw_weather
    UNION ALL SELECT 'raw_air_quality', location_id::VARCHAR, ingested_at FROM raw_air_quality
    UNION ALL SELECT 'raw_bikepoints', station_id, ingested_at FROM raw_bikepoints
    UNION ALL SELECT 'raw_countries', country_code, ingested_at FROM raw_countries
)
GROUP BY table_name, source_key
