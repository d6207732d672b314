WITH m AS ({{ingest_movies}}), r AS ({{ingest_ratings}}),
cat AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
, pm AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM r GROUP BY movie_id
            ORDER BY n_ratings DESC, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, pm.movie_id, cat.title,
       pm.n_ratings, pm.avg_rating
FROM pm LEFT JOIN cat USING (movie_id)
