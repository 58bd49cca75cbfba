-- By brute force: all links, then everything that each station can be reached from.
WITH RECURSIVE stations AS (
    SELECT station_id, lat, lon, nb_docks FROM {{stg_bikepoints}}
    WHERE lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY snapshot_date DESC, lat, lon, nb_docks
    ) = 1
),
links AS MATERIALIZED (
    SELECT a.station_id, b.station_id AS neighbour
    FROM stations AS a
    JOIN stations AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE 2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    )) <= 150
),
reached (station_id, origin) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (station_id) WHERE origin < neighbour
)
SELECT station_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_stations,
    sum(nb_docks) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_docks,
    neighbours
FROM stations
JOIN (SELECT station_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (station_id)
JOIN (SELECT station_id, count(*) - 1 AS neighbours FROM links GROUP BY ALL) USING (station_id)
