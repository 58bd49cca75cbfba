-- The records that the daily weather load adds.
SELECT *
FROM (
    SELECT * FROM {{normalize_weather}}
    QUALIFY count(*) FILTER (
        forecast_date IS NULL OR location_city IS NULL OR temperature_2m IS NULL
        OR temperature_2m NOT BETWEEN -50 AND 60
        OR windspeed_10m NOT BETWEEN 0 AND 300
        OR weathercode NOT BETWEEN 0 AND 99
    ) OVER (PARTITION BY batch_id) = 0
)
ANTI JOIN raw_weather USING (forecast_date, location_city)
QUALIFY rank() OVER (PARTITION BY forecast_date, location_city ORDER BY ingested_at, batch_id) = 1
