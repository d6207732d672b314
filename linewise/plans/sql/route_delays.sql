WITH f AS ({{ingest_flights}})
SELECT origin, dest, count(*) AS n_flights, sum(distance) AS total_distance, avg(arr_delay) AS avg_arr_delay,
       count(*) FILTER (WHERE arr_delay > 0) AS n_arr_delayed FROM f GROUP BY origin, dest
