WITH f AS ({{ingest_flights}})
SELECT count(*) AS n_flights, coalesce(sum(distance), 0.0) AS total_distance FROM f
