WITH incidents AS (
    SELECT floor(lat * 200)::BIGINT AS zone_y, floor(lon * 200)::BIGINT AS zone_x, month_date,
        count(*) AS incident_count,
        count(outcome_status) AS resolved_count,
        count(*) FILTER (is_bicycle_theft) AS bicycle_theft_count
    FROM {{stg_crime}}
    WHERE month_date IS NOT NULL AND lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    GROUP BY ALL
),
supply AS (
    SELECT floor(lat * 200)::BIGINT AS zone_y, floor(lon * 200)::BIGINT AS zone_x,
        date_trunc('month', snapshot_date)::DATE AS month_date,
        count(DISTINCT station_id) AS total_stations,
        avg(occupancy_rate) * 100 AS avg_occupancy_pct
    FROM {{stg_bikepoints}}
    WHERE lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(total_stations, 0) AS total_stations)
FROM incidents
LEFT JOIN supply USING (zone_y, zone_x, month_date)
