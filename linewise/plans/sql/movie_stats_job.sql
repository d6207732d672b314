-- Year, genre and rating statistics of the movie job in one long table.
WITH m AS ({{ingest_movies}}), r AS ({{ingest_ratings}})
SELECT 'movies_per_year' AS report, year AS key, count(*) AS n, CAST(NULL AS DOUBLE) AS avg_rating FROM m GROUP BY year
UNION ALL
SELECT 'ratings_per_year', year, count(*), NULL FROM r GROUP BY year
UNION ALL
SELECT 'movies_per_genre', genre, count(*), NULL FROM (SELECT unnest(list_distinct(genres)) AS genre FROM m) GROUP BY genre
UNION ALL
SELECT 'avg_rating_per_movie', CAST(movie_id AS VARCHAR), NULL, avg(rating) FROM r GROUP BY movie_id
UNION ALL
SELECT 'avg_rating_per_user', CAST(user_id AS VARCHAR), NULL, avg(rating) FROM r GROUP BY user_id
UNION ALL
SELECT 'movie_1_by_year', year, NULL, avg(rating) FROM r WHERE movie_id = 1 GROUP BY year
