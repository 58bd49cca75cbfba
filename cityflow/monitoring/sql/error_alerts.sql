SELECT *,
    row_number() OVER (
        PARTITION BY date_trunc('hour', window_start)
        ORDER BY window_start, function_name NULLS LAST
    ) = 1 AS notified
FROM {{error_counts}}
