-- The records that the daily crime load adds.
SELECT * EXCLUDE (place)
FROM {{accepted_crime}}
ANTI JOIN raw_crime USING (crime_id)
QUALIFY rank() OVER (PARTITION BY crime_id ORDER BY ingested_at, batch_id) = 1
