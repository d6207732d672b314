WITH c AS ({{ingest_calls}})
SELECT township, category, count(*) AS n_calls FROM c GROUP BY township, category
