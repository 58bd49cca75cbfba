-- By brute force: every empty station is compared with every stocked one of its day.
WITH kept AS (
    SELECT * FROM {{stg_bikepoints}}
    WHERE nb_bikes BETWEEN 0 AND 100 AND lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    QUALIFY row_number() OVER (
        PARTITION BY station_id, snapshot_date ORDER BY nb_bikes DESC, nb_docks, lat, lon
    ) = 1
),
donors AS (
    SELECT snapshot_date, a.station_id, b.station_id AS donor_station_id, b.nb_bikes AS donor_bikes,
        2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS distance_m
    FROM kept AS a
    JOIN kept AS b USING (snapshot_date)
    WHERE a.nb_bikes = 0 AND 2 * b.nb_bikes >= b.nb_docks AND distance_m <= 500
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, a.station_id ORDER BY distance_m, b.station_id
    ) = 1
)
SELECT snapshot_date, station_id, donor_station_id, donor_bikes, distance_m
FROM kept
LEFT JOIN donors USING (snapshot_date, station_id)
WHERE nb_bikes = 0
