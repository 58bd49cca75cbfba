-- The intact air-quality responses, each with the list of its records.
WITH unpacked AS (
    SELECT *,
        body ->> '$.hourly.time[*]' AS times,
        json_extract(body, [
            '$.hourly.pm10', '$.hourly.pm2_5', '$.hourly.nitrogen_dioxide', '$.hourly.ozone'
        ]) AS fields,
        [f -> '$[*]' FOR f IN fields] AS series
    FROM {{answered}}
    WHERE feed = 'air_quality'
      AND location_id IS NOT NULL
      AND location_city IS NOT NULL
      AND json_type(body, '$.hourly.time') = 'ARRAY'
)
SELECT archived, batch_id, feed,
    flatten(list_transform(['pm10', 'pm25', 'no2', 'o3'], lambda pollutant, p:
        list_transform(times, lambda moment, i: {
            ingested_at: ingested_at,
            location_city: location_city,
            location_id: location_id,
            parameter: pollutant,
            value: try_cast(series[p][i] AS DOUBLE),
            unit: 'µg/m³',
            measured_at: try_cast(moment AS TIMESTAMPTZ),
            _source: 'open-meteo-aq'
        }))) AS records
FROM unpacked
WHERE list_bool_and([
        CASE coalesce(json_type(f), 'NULL')
            WHEN 'ARRAY' THEN json_array_length(f) >= len(times)
            WHEN 'NULL' THEN archived
            ELSE false
        END FOR f IN fields])
  AND len([v FOR v IN flatten(series)
           IF json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) = 0
  AND len([t FOR t IN times IF t IS NOT NULL AND try_cast(t AS TIMESTAMPTZ) IS NULL]) = 0
