WITH entries AS (
    SELECT table_name, started_at::DATE AS load_date, run_id, rows_inserted
    FROM ingest_runs
    WHERE status = 'success'
    UNION ALL BY NAME
    SELECT table_name, ingest_date AS load_date, row_count FROM {{ingestion_volume}}
)
SELECT table_name, load_date,
    count(run_id) AS successful_runs,
    coalesce(sum(rows_inserted), 0)::BIGINT AS logged_rows,
    coalesce(sum(row_count), 0)::BIGINT AS stored_rows,
    stored_rows - logged_rows AS difference,
    ['missing_rows', 'match', 'unlogged_rows'][sign(difference) + 2] AS verdict
FROM entries
WHERE table_name IN (
    'raw_weather', 'raw_air_quality', 'raw_news', 'raw_bikepoints', 'raw_bank_holidays', 'raw_crime'
)
GROUP BY table_name, load_date
