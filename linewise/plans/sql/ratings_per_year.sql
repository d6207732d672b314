WITH r AS ({{ingest_ratings}})
SELECT year, count(*) AS n_ratings FROM r GROUP BY year
