WITH compared_columns AS (
    SELECT feed, unnest(names) AS column_name
    FROM (VALUES
        ('weather', ['temperature_2m', 'windspeed_10m', 'weathercode']),
        ('air_quality', ['location_city', 'value', 'unit']),
        ('news', ['title', 'description', 'url', 'published_at', 'source_name']),
        ('bikepoints', ['station_name', 'lat', 'lon', 'nb_bikes', 'nb_empty_docks', 'nb_docks']),
        ('bank_holidays', ['notes', 'bunting']),
        ('crime', [
            'persistent_id', 'category', 'location_type', 'lat', 'lon', 'street_name',
            'outcome_status', 'month'
        ])
    ) AS listed (feed, names)
),
sent AS (
    SELECT * FROM (
        SELECT feed, batch_id, generate_subscripts(documents, 1) AS place,
            unnest(documents) AS record, unnest(merge_keys) AS merge_key
        FROM {{intact_batches}}
        WHERE NOT archived AND batch_id IN (SELECT batch_id FROM {{quality_report}} WHERE passed)
    )
    QUALIFY row_number() OVER (
        PARTITION BY feed, merge_key
        ORDER BY (record ->> 'ingested_at')::TIMESTAMPTZ DESC, batch_id DESC, place DESC
    ) = 1
),
resent AS (
    SELECT feed, column_name, merge_key,
        bool_and((record ->> column_name) IS DISTINCT FROM (document ->> column_name)) AS is_new
    FROM sent
    JOIN {{stored_rows}} USING (feed, merge_key)
    JOIN compared_columns USING (feed)
    GROUP BY ALL
)
SELECT 'raw_' || feed AS table_name, column_name,
    count(merge_key) AS resent_keys,
    count(*) FILTER (is_new) AS revised_keys
FROM compared_columns
LEFT JOIN resent USING (feed, column_name)
GROUP BY ALL
