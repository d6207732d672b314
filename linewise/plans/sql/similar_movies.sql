-- The ten movies whose raters overlap most with each movie's own, from all pairs of movies.
WITH r AS (SELECT DISTINCT user_id, movie_id FROM ({{ingest_ratings}})),
sizes AS (SELECT movie_id, count(*) AS size FROM r GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other, count(*) AS n_both
          FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
ranked AS (SELECT p.movie_id, other, n_both, n_both / (s.size + o.size - n_both) AS similarity,
                  row_number() OVER (PARTITION BY p.movie_id ORDER BY similarity DESC, other) AS rank
           FROM pairs p JOIN sizes s ON s.movie_id = p.movie_id JOIN sizes o ON o.movie_id = other)
SELECT ranked.movie_id, rank, other AS similar_movie_id, title AS similar_title, n_both, similarity
FROM ranked LEFT JOIN ({{movie_catalog_upsert}}) m ON m.movie_id = other WHERE rank <= 10
