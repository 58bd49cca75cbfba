WITH months AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month_date,
        count(DISTINCT station_id) AS total_stations,
        [avg(nb_bikes), avg(nb_docks), avg(occupancy_rate) * 100]::VARCHAR[]::DECIMAL(38, 18)[]
            AS means
    FROM {{stg_bikepoints}}
    GROUP BY ALL
)
SELECT month_date, total_stations,
    round(means[1])::DOUBLE AS total_bikes_available,
    round(means[2])::DOUBLE AS total_capacity,
    round(means[3], 1)::DOUBLE AS avg_occupancy_pct
FROM months
