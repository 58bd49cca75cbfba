-- The records of the daily crime responses that pass, with their place in the payload.
SELECT *
FROM (
    SELECT batch_id, generate_subscripts(records, 1) AS place, unnest(records, max_depth := 2)
    FROM {{crime_batches}}
    WHERE NOT archived
)
QUALIFY count(*) FILTER (crime_id IS NULL OR category IS NULL OR month IS NULL)
    OVER (PARTITION BY batch_id) = 0
