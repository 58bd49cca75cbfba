-- The records that the weather backfill fetches, and whether it inserts each.
SELECT * EXCLUDE (batch_id, place, is_stored),
    is_stored IS NULL AND rank() OVER (
        PARTITION BY forecast_date, location_city ORDER BY ingested_at, batch_id
    ) = 1 AS is_inserted
FROM {{weather_observations}}
LEFT JOIN (SELECT DISTINCT forecast_date, location_city, true AS is_stored FROM raw_weather)
    USING (forecast_date, location_city)
WHERE forecast_date::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-03-07'
