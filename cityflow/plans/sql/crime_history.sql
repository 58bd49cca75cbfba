-- The records that the crime backfill fetches, and whether it inserts each.
SELECT *, crime_id NOT IN (SELECT crime_id FROM raw_crime) AS is_inserted
FROM (
    SELECT unnest(records, max_depth := 2)
    FROM {{crime_batches}}
    WHERE request_month IN ('2025-11', '2025-12', '2026-01', '2026-02')
      AND len([r FOR r IN records IF r.crime_id IS NULL]) = 0
)
