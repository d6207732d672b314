WITH m AS ({{ingest_movies}})
SELECT line_no, movie_id, title, genres, year FROM m WHERE list_contains(genres, 'Comedy')
