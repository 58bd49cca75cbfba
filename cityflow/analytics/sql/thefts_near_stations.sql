-- By brute force within a band of latitude that is wider than the radius.
WITH stations AS (
    SELECT station_id, lat, lon FROM raw_bikepoints
    WHERE lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_date DESC, lat, lon) = 1
),
nearby AS (
    SELECT station_id, category = 'bicycle-theft' AS is_theft,
        2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )) AS distance_m
    FROM stations AS a
    JOIN raw_crime AS b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
    WHERE b.lat BETWEEN 51 AND 52 AND b.lon BETWEEN -1 AND 0.5 AND distance_m <= 250
)
SELECT station_id, lat, lon,
    count(distance_m) AS incidents,
    count(*) FILTER (is_theft) AS bicycle_thefts,
    min(distance_m) FILTER (is_theft) AS nearest_theft_m
FROM stations
LEFT JOIN nearby USING (station_id)
GROUP BY ALL
