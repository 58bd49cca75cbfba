SELECT table_name, started_at::DATE AS run_date,
    count(*) AS runs,
    count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'warning') AS rejected,
    count(*) FILTER (status = 'failed') AS failed,
    succeeded / runs * 100 AS success_pct,
    coalesce(sum(rows_extracted), 0)::BIGINT AS rows_extracted,
    coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted,
    coalesce(sum(duplicate_keys), 0)::BIGINT AS duplicate_keys,
    median((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS median_seconds,
    max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM ingest_runs
GROUP BY table_name, run_date
