SELECT * EXCLUDE (batch_id) FROM {{bank_holidays_inserts}}
UNION ALL BY NAME
SELECT * FROM raw_bank_holidays
