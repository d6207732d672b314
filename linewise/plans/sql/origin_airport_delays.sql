WITH f AS ({{ingest_flights}})
SELECT origin, count(*) AS n_departures, count(*) FILTER (WHERE dep_delay > 0) AS n_dep_delayed,
       avg(dep_delay) FILTER (WHERE dep_delay > 0) AS avg_dep_delay FROM f GROUP BY origin
