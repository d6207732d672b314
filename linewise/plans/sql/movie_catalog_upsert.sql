-- The current catalogue: each movie's valid listing with the greatest line number.
WITH m AS ({{ingest_movies}})
SELECT movie_id, line_no, title, genres, year FROM m
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
