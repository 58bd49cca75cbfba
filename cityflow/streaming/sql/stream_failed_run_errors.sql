SELECT runs.run_id, table_name, status, started_at, log_id, ts, message
FROM ingest_runs AS runs
LEFT JOIN (SELECT DISTINCT * FROM function_logs WHERE severity = 'ERROR') AS errors
    ON errors.run_id = runs.run_id AND ts BETWEEN started_at AND started_at + INTERVAL 5 MINUTE
WHERE status IN ('warning', 'failed')
