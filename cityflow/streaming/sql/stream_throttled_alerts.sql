WITH RECURSIVE errors AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY function_name ORDER BY received_at, log_id) AS turn
    FROM (SELECT DISTINCT function_name, log_id, received_at, ts FROM {{loader_errors}})
),
-- For each error, the one that would notify next if this one did.
successors AS MATERIALIZED (
    SELECT log_id, turn,
        first_value(log_id ORDER BY turn) OVER (
            PARTITION BY function_name ORDER BY epoch_us(received_at)
            RANGE BETWEEN 3600000000 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS next_id
    FROM errors
),
sent (log_id, previous_turn) AS (
    SELECT log_id, 0::BIGINT FROM errors WHERE turn = 1
    UNION ALL
    SELECT next_id, turn FROM sent JOIN successors USING (log_id) WHERE next_id IS NOT NULL
)
SELECT function_name, log_id, received_at AS notified_at, ts AS error_ts,
    turn - previous_turn - 1 AS suppressed_before
FROM sent
JOIN errors USING (log_id)
