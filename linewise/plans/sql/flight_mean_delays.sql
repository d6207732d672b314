WITH f AS ({{ingest_flights}})
SELECT avg(dep_delay) FILTER (WHERE dep_delay > 0) AS avg_dep_delay, avg(arr_delay) FILTER (WHERE arr_delay > 0) AS avg_arr_delay FROM f
