WITH days AS (
    SELECT station_id, snapshot_date, avg(occupancy_rate) AS occupancy,
        min([lat, lon]) FILTER (lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5) AS place
    FROM {{stg_bikepoints}}
    GROUP BY ALL
),
temperatures AS (
    SELECT forecast_date::DATE AS snapshot_date, avg(temperature_2m) AS temperature
    FROM raw_weather
    WHERE temperature_2m BETWEEN -50 AND 60 AND ingested_at::DATE <= forecast_date::DATE
    GROUP BY ALL
),
particles AS (
    SELECT measured_at::DATE AS snapshot_date, avg(value) AS pm25
    FROM raw_air_quality
    WHERE parameter = 'pm25' AND value BETWEEN 0 AND 10000
      AND ingested_at::DATE <= measured_at::DATE
    GROUP BY ALL
),
holidays AS (
    SELECT DISTINCT holiday_date AS snapshot_date, true AS is_holiday
    FROM {{stg_bank_holidays}}
    WHERE is_england_wales AND ingested_at::DATE <= holiday_date
),
known_crime AS (
    SELECT station_id, snapshot_date, month AS crime_month,
        count(*) AS incidents,
        count(*) FILTER (is_bicycle_theft) AS bicycle_thefts
    FROM days
    JOIN {{stg_crime}}
        ON floor(lat * 200) = floor(place[1] * 200) AND floor(lon * 200) = floor(place[2] * 200)
    WHERE month_date IS NOT NULL AND lat BETWEEN 51 AND 52 AND lon BETWEEN -1 AND 0.5
      AND ingested_at::DATE <= snapshot_date
    GROUP BY station_id, snapshot_date, month
    QUALIFY month = max(month) OVER (PARTITION BY station_id, snapshot_date)
)
SELECT * EXCLUDE (place) REPLACE (coalesce(is_holiday, false) AS is_holiday)
FROM days
LEFT JOIN temperatures USING (snapshot_date)
LEFT JOIN particles USING (snapshot_date)
LEFT JOIN holidays USING (snapshot_date)
LEFT JOIN known_crime USING (station_id, snapshot_date)
