-- The intact crime responses, each with the list of its records.
SELECT archived, batch_id, feed, request_month,
    [{
        ingested_at: ingested_at,
        crime_id: try_cast(c ->> 'id' AS BIGINT),
        persistent_id: nullif(c ->> 'persistent_id', ''),
        category: c ->> 'category',
        location_type: c ->> 'location_type',
        lat: try_cast(c ->> '$.location.latitude' AS DOUBLE),
        lon: try_cast(c ->> '$.location.longitude' AS DOUBLE),
        street_name: c ->> '$.location.street.name',
        outcome_status: c ->> '$.outcome_status.category',
        month: c ->> 'month',
        _source: 'uk-police'
    } FOR c IN json_extract(body, '$[*]')] AS records
FROM {{answered}}
WHERE feed = 'crime'
  AND json_type(body) = 'ARRAY'
  AND len([t FOR t IN json_type(body, '$[*].id') IF t NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) = 0
  AND len([t FOR t IN (body ->> '$[*].location.latitude') || (body ->> '$[*].location.longitude')
           IF t IS NOT NULL AND try_cast(t AS DOUBLE) IS NULL]) = 0
