SELECT * EXCLUDE (batch_id, place)
FROM {{accepted_crime}}
ANTI JOIN raw_crime USING (crime_id)
QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY ingested_at, batch_id, place) = 1
