SELECT ingested_at, snapshot_date, station_id, station_name, lat, lon,
    nb_bikes, nb_empty_docks, nb_docks, _source, nb_bikes / nb_docks AS occupancy_rate
FROM raw_bikepoints
WHERE nb_docks > 0
