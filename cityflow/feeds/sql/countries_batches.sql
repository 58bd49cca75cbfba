-- The intact countries responses, each with a list of its one record.
SELECT archived, batch_id, feed,
    [{
        ingested_at: ingested_at,
        country_code: body ->> '$[0].cca2',
        country_name: body ->> '$[0].name.common',
        capital: coalesce(body ->> '$[0].capital[0]', ''),
        population: try_cast(body ->> '$[0].population' AS BIGINT),
        area_km2: try_cast(body ->> '$[0].area' AS DOUBLE),
        region: body ->> '$[0].region',
        languages: coalesce(array_to_string(body ->> '$[0].languages.*', ','), ''),
        currencies: coalesce(array_to_string(json_keys(body, '$[0].currencies'), ','), ''),
        _source: 'restcountries'
    }] AS records
FROM {{answered}}
WHERE feed = 'countries'
  AND json_array_length(body) > 0
  AND coalesce(json_type(body, '$[0].population'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(body, '$[0].area'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
