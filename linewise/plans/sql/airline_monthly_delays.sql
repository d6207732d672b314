WITH f AS ({{ingest_flights}})
SELECT airline, TRY_CAST(split_part(flight_date, '-', 2) AS INTEGER) AS month, count(*) AS n_flights,
       count(*) FILTER (WHERE dep_delay > 0) AS n_delayed,
       count(*) FILTER (WHERE dep_delay > 0) * 100.0 / count(*) AS pct_delayed,
       avg(dep_delay) FILTER (WHERE dep_delay > 0) AS avg_delay
FROM f GROUP BY airline, month
