-- The records of the archived weather responses that have whole keys.
SELECT *
FROM (
    SELECT batch_id, generate_subscripts(records, 1) AS place, unnest(records, max_depth := 2)
    FROM {{weather_batches}}
    WHERE archived
)
QUALIFY count(*) FILTER (forecast_date IS NULL OR location_city IS NULL)
    OVER (PARTITION BY batch_id) = 0
