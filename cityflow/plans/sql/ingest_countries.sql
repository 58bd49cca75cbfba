WITH latest AS (
    SELECT * EXCLUDE (batch_id)
    FROM {{countries_upserts}}
    QUALIFY row_number() OVER (
        PARTITION BY country_code ORDER BY ingested_at DESC, batch_id DESC
    ) = 1
)
SELECT * FROM latest
UNION ALL BY NAME
SELECT * FROM {{stg_countries}} ANTI JOIN latest USING (country_code)
