WITH runs AS MATERIALIZED (
    SELECT table_name, status, rows_inserted, ingested_at::DATE AS run_date,
        'extract-' || replace(feed, '_', '-') AS function_name,
        time_bucket(INTERVAL 5 MINUTES, ingested_at) AS window_start
    FROM {{ingest_all_feeds}}
    JOIN feed_responses USING (batch_id)
),
raised AS (
    SELECT table_name, run_date, window_start,
        row_number() OVER (
            PARTITION BY date_trunc('hour', window_start) ORDER BY window_start, function_name
        ) = 1 AS notified
    FROM runs
    WHERE status <> 'success'
    GROUP BY table_name, run_date, function_name, window_start
),
daily_alerts AS (
    SELECT table_name, run_date,
        count(*) AS alerts,
        count(*) FILTER (notified) AS notifications,
        min(window_start) AS first_alert_at
    FROM raised
    GROUP BY ALL
),
daily_runs AS (
    SELECT table_name, run_date,
        count(*) AS runs,
        count(*) FILTER (status = 'warning') AS rejected,
        count(*) FILTER (status = 'failed') AS failed,
        sum(rows_inserted)::BIGINT AS logged_rows
    FROM runs
    GROUP BY ALL
)
SELECT daily_runs.*,
    if(table_name = 'raw_countries', NULL, logged_rows) AS gained_rows,
    rejected + failed AS errors,
    coalesce(alerts, 0) AS alerts,
    coalesce(notifications, 0) AS notifications,
    first_alert_at
FROM daily_runs
LEFT JOIN daily_alerts USING (table_name, run_date)
