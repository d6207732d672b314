WITH f AS ({{ingest_flights}})
SELECT airline, count(*) AS n_flights, count(*) FILTER (WHERE dep_delay > 0) AS n_delayed,
       count(*) FILTER (WHERE dep_delay > 0) * 100.0 / count(*) AS pct_delayed FROM f GROUP BY airline
