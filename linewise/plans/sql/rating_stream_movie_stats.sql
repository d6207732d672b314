-- Final per-movie figures of the rating stream.
WITH r AS ({{ingest_ratings}})
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM r GROUP BY movie_id
