SELECT station_id, snapshot_date, station_name, nb_bikes, nb_docks, occupancy_rate,
    max(snapshot_date) FILTER (nb_bikes > 0) OVER (PARTITION BY station_id) AS last_stocked_date
FROM {{stg_bikepoints}}
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY snapshot_date DESC, nb_bikes DESC NULLS LAST, nb_docks DESC,
        station_name DESC NULLS LAST
) = 1
