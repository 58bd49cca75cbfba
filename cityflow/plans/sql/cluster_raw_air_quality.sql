SELECT ingested_at::DATE AS ingest_date, location_city, parameter,
    count(*) AS row_count,
    count(*) - count(value) AS null_values,
    min(measured_at) AS first_measured_at,
    max(measured_at) AS last_measured_at
FROM raw_air_quality
GROUP BY ALL
