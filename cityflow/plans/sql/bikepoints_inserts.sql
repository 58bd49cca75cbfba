-- The records that the daily bike-station load adds.
SELECT *
FROM (
    SELECT * FROM {{normalize_bikepoints}}
    QUALIFY count(*) FILTER (
        station_id IS NULL OR nb_docks IS NULL
        OR lat NOT BETWEEN 51 AND 52
        OR lon NOT BETWEEN -1 AND 0.5
        OR nb_bikes NOT BETWEEN 0 AND 100
        OR nb_docks NOT BETWEEN 1 AND 100
    ) OVER (PARTITION BY batch_id) = 0
)
ANTI JOIN raw_bikepoints USING (station_id, snapshot_date)
QUALIFY rank() OVER (PARTITION BY station_id, snapshot_date ORDER BY ingested_at, batch_id) = 1
