WITH m AS ({{ingest_movies}}), r AS ({{ingest_ratings}}),
cat AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS n_movies
FROM (SELECT r.rating, r.movie_id, unnest(list_distinct(cat.genres)) AS genre FROM r JOIN cat USING (movie_id))
GROUP BY genre
