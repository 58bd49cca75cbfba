SELECT *, rank() OVER (PARTITION BY month_date ORDER BY empty_days DESC) AS empty_rank
FROM (
    SELECT station_id, date_trunc('month', snapshot_date)::DATE AS month_date,
        count(DISTINCT snapshot_date) AS days_seen,
        count(DISTINCT snapshot_date) FILTER (nb_bikes = 0) AS empty_days,
        count(DISTINCT snapshot_date) FILTER (nb_empty_docks = 0) AS full_days,
        avg(occupancy_rate) * 100 AS avg_occupancy_pct
    FROM {{stg_bikepoints}}
    GROUP BY ALL
)
