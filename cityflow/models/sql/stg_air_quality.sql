SELECT ingested_at, location_city, location_id, parameter, value, unit, measured_at, _source
FROM raw_air_quality
WHERE value >= 0 AND NOT isnan(value)
