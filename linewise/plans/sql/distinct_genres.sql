WITH m AS ({{ingest_movies}})
SELECT DISTINCT unnest(genres) AS genre FROM m
