SELECT ingested_at, country_code, country_name, capital, population, area_km2, region,
    coalesce(array_to_string(languages, ','), '') AS languages,
    coalesce(array_to_string(currencies, ','), '') AS currencies,
    _source
FROM raw_countries
