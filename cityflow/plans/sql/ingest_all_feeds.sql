WITH written AS (
    SELECT batch_id FROM {{weather_inserts}}
    UNION ALL SELECT batch_id FROM {{air_quality_inserts}}
    UNION ALL SELECT batch_id FROM {{news_inserts}}
    UNION ALL SELECT batch_id FROM {{countries_upserts}}
    UNION ALL SELECT batch_id FROM {{bikepoints_inserts}}
    UNION ALL SELECT batch_id FROM {{bank_holidays_inserts}}
    UNION ALL SELECT batch_id FROM {{crime_inserts}}
)
SELECT batch_id,
    'raw_' || feed AS table_name,
    CASE WHEN passed THEN 'success' WHEN NOT passed THEN 'warning' ELSE 'failed' END AS status,
    coalesce(total_records, 0) AS rows_extracted,
    coalesce(inserted, 0) AS rows_inserted,
    coalesce(duplicate_keys, 0) AS duplicate_keys,
    coalesce(passed, true) AS quality_passed,
    coalesce(null_violations, '') AS null_violations,
    coalesce(range_violations, '') AS range_violations
FROM feed_responses
LEFT JOIN {{quality_report}} USING (batch_id, feed)
LEFT JOIN (SELECT batch_id, count(*) AS inserted FROM written GROUP BY ALL) USING (batch_id)
