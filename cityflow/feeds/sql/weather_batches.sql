-- The intact weather responses, each with the list of its records.
WITH unpacked AS (
    SELECT *,
        body ->> '$.hourly.time[*]' AS times,
        body -> '$.hourly.temperature_2m[*]' AS temperatures,
        body -> '$.hourly.windspeed_10m[*]' AS winds,
        body -> '$.hourly.weathercode[*]' AS codes
    FROM {{answered}}
    WHERE feed = 'weather'
      AND json_type(body, [
          '$.hourly.time',
          '$.hourly.temperature_2m',
          '$.hourly.windspeed_10m',
          '$.hourly.weathercode'
      ]) IS NOT DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
)
SELECT archived, batch_id, feed,
    list_transform(times, lambda moment, i: {
        ingested_at: ingested_at,
        location_city: location_city,
        temperature_2m: try_cast(temperatures[i] AS DOUBLE),
        windspeed_10m: try_cast(winds[i] AS DOUBLE),
        weathercode: try_cast(codes[i] AS BIGINT),
        forecast_date: try_cast(moment AS TIMESTAMPTZ),
        _source: if(archived, 'open-meteo-archive', 'open-meteo')
    }) AS records
FROM unpacked
WHERE least(len(temperatures), len(winds), len(codes)) >= len(times)
  AND len([v FOR v IN temperatures || winds || codes
           IF json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) = 0
  AND len([t FOR t IN times IF t IS NOT NULL AND try_cast(t AS TIMESTAMPTZ) IS NULL]) = 0
