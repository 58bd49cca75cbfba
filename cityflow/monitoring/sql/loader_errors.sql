-- The log entries that are errors of a loader, redelivered ones included.
SELECT * FROM function_logs
WHERE severity = 'ERROR' AND resource_type = 'cloud_run_revision' AND managed_by = 'cloudfunctions'
