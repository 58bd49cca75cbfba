-- The stream must end with what a full build gives.
SELECT * FROM {{mart_city_conditions}}
