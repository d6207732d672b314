-- Flights, late departures, share late and mean delay per hour of actual departure.
WITH f AS ({{ingest_flights}}),
h AS (SELECT CAST(substr(dep_time, 1, 2) AS INTEGER) AS hour, dep_delay FROM f
      WHERE regexp_full_match(dep_time, '[0-9]{4}'))
SELECT hour, count(*) AS n_flights, count(*) FILTER (WHERE dep_delay > 0) AS n_delayed,
       count(*) FILTER (WHERE dep_delay > 0) * 100.0 / count(*) AS pct_delayed,
       avg(dep_delay) FILTER (WHERE dep_delay > 0) AS avg_delay
FROM h GROUP BY hour
