WITH usable AS (
    SELECT batch_id FROM {{intact_batches}}
    WHERE archived AND len([k FOR k IN merge_keys IF 'NULL' IN json_type(k, '$[*]')]) = 0
),
asked AS (
    SELECT feed, count(*) AS responses, count(*) FILTER (batch_id NOT IN (FROM usable)) AS skipped
    FROM archive_responses
    WHERE feed <> 'crime' OR request_month IN ('2025-11', '2025-12', '2026-01', '2026-02')
    GROUP BY feed
),
loaded (feed, fetched, inserted, stored) AS (
    SELECT 'weather', count(*), count(*) FILTER (is_inserted), (SELECT count(*) FROM raw_weather)
    FROM {{weather_history}}
    UNION ALL
    SELECT 'air_quality', count(*), count(*) FILTER (is_inserted),
        (SELECT count(*) FROM raw_air_quality)
    FROM {{air_quality_history}}
    UNION ALL
    SELECT 'crime', count(*), count(*) FILTER (is_inserted), (SELECT count(*) FROM raw_crime)
    FROM {{crime_history}}
)
SELECT 'raw_' || feed AS table_name,
    coalesce(responses, 0) AS responses,
    coalesce(skipped, 0) AS responses_skipped,
    fetched AS rows_fetched,
    inserted AS rows_inserted,
    stored + inserted AS rows_after
FROM loaded
LEFT JOIN asked USING (feed)
