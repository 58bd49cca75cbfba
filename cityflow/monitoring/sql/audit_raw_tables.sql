WITH stored AS MATERIALIZED (SELECT * FROM {{stored_rows}})
SELECT 'raw_' || feed AS table_name, reason AS rule, column_name,
    count(document) FILTER (if(reason = 'null',
        (document ->> column_name) IS NULL,
        try_cast(document ->> column_name AS DOUBLE) NOT BETWEEN low AND high
    )) AS violations,
    count(document) AS total_rows
FROM {{rules}}
LEFT JOIN stored USING (feed)
GROUP BY ALL
UNION ALL
SELECT 'raw_' || feed, 'duplicate_key', '*',
    count(document) - count(DISTINCT merge_key),
    count(document)
FROM (SELECT DISTINCT feed FROM {{rules}})
LEFT JOIN stored USING (feed)
GROUP BY feed
