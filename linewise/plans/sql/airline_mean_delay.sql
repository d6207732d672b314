WITH f AS ({{ingest_flights}})
SELECT airline, coalesce(sum(dep_delay) FILTER (WHERE dep_delay > 0), 0.0) AS total_delay,
       avg(dep_delay) FILTER (WHERE dep_delay > 0) AS avg_delay FROM f GROUP BY airline
