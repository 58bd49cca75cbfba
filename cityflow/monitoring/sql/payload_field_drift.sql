WITH inspected AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_objects
    FROM (
        SELECT feed, ingested_at,
            unnest(CASE
                WHEN feed IN ('weather', 'air_quality') THEN [body -> '$.hourly']
                WHEN feed = 'news' THEN body -> '$.articles[*]'
                WHEN feed = 'bank_holidays' THEN body -> '$.*.events[*]'
                ELSE body -> '$[*]'
            END) AS item
        FROM {{answered}}
        WHERE NOT archived
    )
    WHERE json_type(item) = 'OBJECT'
)
SELECT feed, field,
    count(*) AS objects,
    count(*) FILTER (kind = 'NULL') AS null_objects,
    max(feed_objects) - count(*) AS missing_objects,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM (
    SELECT *, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
    FROM inspected
)
GROUP BY feed, field
