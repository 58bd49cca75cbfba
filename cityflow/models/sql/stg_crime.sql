SELECT ingested_at, crime_id, persistent_id, category, location_type, lat, lon, street_name,
    outcome_status, month,
    if(regexp_full_match(month, '\d{4}-\d\d'), try_cast(month || '-01' AS DATE), NULL)
        AS month_date,
    _source,
    outcome_status IS NOT NULL AS is_resolved,
    category = 'bicycle-theft' AS is_bicycle_theft
FROM raw_crime
