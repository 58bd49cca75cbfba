-- The records that the daily holiday load adds.
SELECT *
FROM (
    SELECT * FROM {{normalize_bank_holidays}}
    QUALIFY count(*) FILTER (title IS NULL OR holiday_date IS NULL) OVER (PARTITION BY batch_id) = 0
)
ANTI JOIN raw_bank_holidays USING (division, holiday_date, title)
QUALIFY rank() OVER (PARTITION BY division, holiday_date, title ORDER BY ingested_at, batch_id) = 1
