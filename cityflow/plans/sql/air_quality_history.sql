-- The records that the air-quality backfill fetches, and whether it inserts each.
SELECT * EXCLUDE (batch_id, is_stored),
    is_stored IS NULL AND rank() OVER (
        PARTITION BY location_id, parameter, measured_at ORDER BY ingested_at, batch_id
    ) = 1 AS is_inserted
FROM (
    SELECT batch_id, unnest(records, max_depth := 2)
    FROM {{air_quality_batches}}
    WHERE archived AND len([r FOR r IN records IF r.measured_at IS NULL]) = 0
)
LEFT JOIN (
    SELECT DISTINCT location_id, parameter, measured_at, true AS is_stored FROM raw_air_quality
) USING (location_id, parameter, measured_at)
WHERE measured_at::DATE BETWEEN ingested_at::DATE - 60 AND ingested_at::DATE
