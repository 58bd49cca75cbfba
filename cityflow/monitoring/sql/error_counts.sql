SELECT function_name,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS error_count
FROM {{loader_errors}}
GROUP BY function_name, window_start
