SELECT
    unnest([c FOR c IN [
        if(crime_id IS NULL, 'crime_id', NULL),
        if(category IS NULL, 'category', NULL),
        if(month_date IS NULL, 'month_date', NULL)
    ] IF c IS NOT NULL]) AS column_name,
    crime_id, category, month, street_name, ingested_at
FROM {{stg_crime}}
