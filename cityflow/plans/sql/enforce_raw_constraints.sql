WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number,
        (document ->> 'ingested_at')::TIMESTAMPTZ AS ingested_at
    FROM {{stored_rows}}
),
invalid AS (
    SELECT DISTINCT number, true AS is_invalid
    FROM numbered
    JOIN {{rules}} USING (feed)
    WHERE if(reason = 'null',
        (document ->> column_name) IS NULL,
        try_cast(document ->> column_name AS DOUBLE) NOT BETWEEN low AND high)
),
placed AS (
    SELECT feed, ingested_at, is_invalid,
        row_number() OVER (PARTITION BY feed, merge_key, is_invalid ORDER BY ingested_at) AS place
    FROM numbered
    LEFT JOIN invalid USING (number)
)
SELECT 'raw_' || feed AS table_name, ingested_at::DATE AS ingest_date,
    count(*) AS rows_before,
    count(is_invalid) AS invalid_rows,
    count(*) FILTER (is_invalid IS NULL AND place > 1) AS duplicate_rows,
    count(*) FILTER (is_invalid IS NULL AND place = 1) AS rows_after
FROM placed
GROUP BY ALL
