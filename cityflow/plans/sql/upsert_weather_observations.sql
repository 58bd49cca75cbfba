WITH latest AS (
    SELECT * EXCLUDE (batch_id, place)
    FROM {{weather_observations}}
    QUALIFY row_number() OVER (
        PARTITION BY forecast_date, location_city
        ORDER BY ingested_at DESC, batch_id DESC, place DESC
    ) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM raw_weather ANTI JOIN latest USING (forecast_date, location_city)
