-- Every intact response with its quality report and the list of rules that it breaks.
WITH batches AS MATERIALIZED (SELECT * FROM {{intact_batches}}),
broken_rules AS (
    SELECT archived, batch_id, turn, reason, column_name,
        count(*) AS bad_records,
        min(try_cast(document ->> column_name AS DOUBLE)) AS lowest,
        max(try_cast(document ->> column_name AS DOUBLE)) AS highest,
        column_name || ': ' || bad_records
            || if(reason = 'null', ' null(s)', printf(' value(s) outside [%.1f, %.1f]', low, high))
            AS message
    FROM (SELECT archived, batch_id, feed, unnest(documents) AS document FROM batches)
    JOIN {{rules}} USING (feed)
    WHERE if(reason = 'null',
        (document ->> column_name) IS NULL,
        try_cast(document ->> column_name AS DOUBLE) NOT BETWEEN low AND high)
    GROUP BY archived, batch_id, turn, reason, column_name, low, high
),
findings AS (
    SELECT archived, batch_id,
        string_agg(message, '; ' ORDER BY turn) FILTER (reason = 'null') AS null_messages,
        string_agg(message, '; ' ORDER BY turn) FILTER (reason = 'range') AS range_messages,
        list(struct_pack(reason, column_name, bad_records, lowest, highest)) AS violations
    FROM broken_rules
    GROUP BY ALL
)
SELECT archived, batch_id, feed,
    violations IS NULL AS passed,
    len(documents) AS total_records,
    coalesce(null_messages, '') AS null_violations,
    coalesce(range_messages, '') AS range_violations,
    len(merge_keys) - len(list_distinct(merge_keys)) AS duplicate_keys,
    violations
FROM batches
LEFT JOIN findings USING (archived, batch_id)
