WITH m AS ({{ingest_movies}})
SELECT genre, count(*) AS n_movies FROM (SELECT unnest(list_distinct(genres)) AS genre FROM m) GROUP BY genre
