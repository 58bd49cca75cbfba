WITH kept AS (
    SELECT *, (nb_docks, station_name, lat, lon) AS state
    FROM {{stg_bikepoints}}
    WHERE station_name IS NOT NULL AND lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_date ORDER BY state) = 1
),
marked AS (
    SELECT *,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY snapshot_date)
            AS is_new
    FROM kept
),
versions AS (
    SELECT station_id, version, station_name, lat, lon, nb_docks,
        min(snapshot_date) AS valid_from, count(*) AS days_seen
    FROM (
        SELECT *,
            count(*) FILTER (is_new) OVER (PARTITION BY station_id ORDER BY snapshot_date)
                AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (days_seen),
    lead(valid_from) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
    days_seen
FROM versions
