WITH m AS ({{ingest_movies}})
SELECT year, count(*) AS n_movies FROM m GROUP BY year
