-- The stream must end with the counts of the whole log.
SELECT * FROM {{error_counts}}
