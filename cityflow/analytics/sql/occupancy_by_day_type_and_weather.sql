WITH weather_days AS (
    SELECT forecast_date::DATE AS snapshot_date,
        if(4 * count(*) FILTER (weathercode >= 51) >= count(*), 'wet', 'dry') AS kind
    FROM raw_weather
    WHERE weathercode IS NOT NULL
    GROUP BY ALL
),
labelled AS (
    SELECT *,
        CASE
            WHEN snapshot_date IN (
                SELECT holiday_date FROM {{stg_bank_holidays}} WHERE is_england_wales
            ) THEN 'holiday'
            WHEN isodow(snapshot_date) > 5 THEN 'weekend'
            ELSE 'weekday'
        END AS day_type,
        coalesce(kind, 'unknown') AS weather
    FROM {{stg_bikepoints}}
    LEFT JOIN weather_days USING (snapshot_date)
    WHERE nb_bikes IS NOT NULL
)
SELECT day_type, weather,
    count(DISTINCT snapshot_date) AS days,
    count(*) AS snapshots,
    avg(occupancy_rate) * 100 AS avg_occupancy_pct,
    avg((nb_bikes = 0)::INT) * 100 AS empty_pct
FROM labelled
GROUP BY ALL
