WITH r AS ({{ingest_ratings}})
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share FROM r GROUP BY rating
