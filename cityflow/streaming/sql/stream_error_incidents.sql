WITH marked AS (
    SELECT *,
        ts > lag(ts) OVER (PARTITION BY function_name ORDER BY ts) + INTERVAL 30 MINUTE AS is_start
    FROM (SELECT DISTINCT function_name, log_id, ts, run_id FROM {{loader_errors}})
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY function_name ORDER BY ts) AS incident
    FROM marked
)
SELECT function_name,
    min(ts) AS first_error_at,
    max(ts) AS last_error_at,
    count(*) AS errors,
    count(DISTINCT run_id) AS runs_affected
FROM numbered
GROUP BY function_name, incident
