SELECT measured_at::DATE AS date,
    string_agg(DISTINCT parameter, ',' ORDER BY parameter) AS parameters_measured
FROM {{stg_air_quality}}
GROUP BY ALL
