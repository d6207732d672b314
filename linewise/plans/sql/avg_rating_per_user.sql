WITH r AS ({{ingest_ratings}})
SELECT user_id, avg(rating) AS avg_rating FROM r GROUP BY user_id
