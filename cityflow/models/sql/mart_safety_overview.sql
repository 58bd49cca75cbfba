WITH holiday_months AS (
    SELECT DISTINCT date_trunc('month', holiday_date)::DATE AS month_date, true AS has_bank_holiday
    FROM {{stg_bank_holidays}}
    WHERE is_england_wales
)
SELECT *
    REPLACE (coalesce(has_bank_holiday, false) AS has_bank_holiday)
    RENAME (category AS crime_category)
FROM {{monthly_crime}}
LEFT JOIN {{monthly_bikes}} USING (month_date)
LEFT JOIN holiday_months USING (month_date)
