WITH r AS ({{ingest_ratings}})
SELECT movie_id, avg(rating) AS avg_rating FROM r GROUP BY movie_id
