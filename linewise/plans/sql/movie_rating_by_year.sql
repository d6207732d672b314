WITH r AS ({{ingest_ratings}})
SELECT year, avg(rating) AS avg_rating FROM r WHERE movie_id = 1 GROUP BY year
