SELECT ingested_at, division, title,
    if(regexp_full_match(holiday_date, '\d{4}-\d\d-\d\d'), try_cast(holiday_date AS DATE), NULL)
        AS holiday_date,
    nullif(regexp_replace(notes, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS notes,
    bunting, _source,
    division = 'england-and-wales' AS is_england_wales
FROM raw_bank_holidays
