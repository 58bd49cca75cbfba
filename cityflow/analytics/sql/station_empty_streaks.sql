WITH station_days AS (
    SELECT station_id, snapshot_date, bool_and(nb_bikes = 0) AS is_empty,
        max(snapshot_date) OVER (PARTITION BY station_id) AS latest_date
    FROM {{stg_bikepoints}}
    WHERE nb_bikes IS NOT NULL
    GROUP BY station_id, snapshot_date
),
streaks AS (
    SELECT *,
        snapshot_date - row_number() OVER (PARTITION BY station_id ORDER BY snapshot_date)::INT
            AS streak
    FROM station_days
    WHERE is_empty
)
SELECT station_id,
    min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date,
    count(*) AS days,
    bool_or(snapshot_date = latest_date) AS ongoing
FROM streaks
GROUP BY station_id, streak
HAVING count(*) >= 2
