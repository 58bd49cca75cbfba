-- The intact bike-station responses, each with the list of its records.
WITH unpacked AS (
    SELECT *,
        body -> '$[*]' AS stations,
        [[
            [p ->> 'value' FOR p IN json_extract(s, '$.additionalProperties[*]')
             IF (p ->> 'key') = wanted][1]
            FOR wanted IN ['NbBikes', 'NbEmptyDocks', 'NbDocks']
        ] FOR s IN stations] AS texts,
        [[
            if(regexp_full_match(t, '[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN station_texts
        ] FOR station_texts IN texts] AS counts
    FROM {{answered}}
    WHERE feed = 'bikepoints' AND json_type(body) = 'ARRAY'
)
SELECT archived, batch_id, feed,
    list_transform(stations, lambda s, i: {
        ingested_at: ingested_at,
        snapshot_date: ingested_at::DATE,
        station_id: s ->> 'id',
        station_name: s ->> 'commonName',
        lat: try_cast(s ->> 'lat' AS DOUBLE),
        lon: try_cast(s ->> 'lon' AS DOUBLE),
        nb_bikes: counts[i][1],
        nb_empty_docks: counts[i][2],
        nb_docks: counts[i][3],
        _source: 'tfl-bikepoint'
    }) AS records
FROM unpacked
WHERE len([t FOR t IN json_type(body, '$[*].lat') || json_type(body, '$[*].lon')
           IF t NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) = 0
