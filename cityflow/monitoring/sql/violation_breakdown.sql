WITH messages AS (
    SELECT *, 'null' AS rule, unnest(null_violations) AS message FROM ingest_runs
    UNION ALL
    SELECT *, 'range', unnest(range_violations) FROM ingest_runs
)
SELECT table_name, rule, split_part(message, ':', 1) AS column_name,
    count(DISTINCT run_id) AS runs,
    sum(regexp_extract(message, ': ([0-9]+)', 1)::BIGINT)::BIGINT AS bad_values,
    min(started_at) AS first_seen,
    max(started_at) AS last_seen
FROM messages
WHERE regexp_matches(message, '^[^:]+: [0-9]')
GROUP BY ALL
