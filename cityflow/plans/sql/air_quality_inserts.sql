-- The records that the daily air-quality load adds.
SELECT *
FROM (
    SELECT * FROM {{normalize_air_quality}}
    QUALIFY count(*) FILTER (value IS NULL OR measured_at IS NULL OR value NOT BETWEEN 0 AND 10000)
        OVER (PARTITION BY batch_id) = 0
)
ANTI JOIN raw_air_quality USING (location_id, parameter, measured_at)
QUALIFY rank() OVER (
    PARTITION BY location_id, parameter, measured_at ORDER BY ingested_at, batch_id
) = 1
