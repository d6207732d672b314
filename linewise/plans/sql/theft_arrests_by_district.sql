WITH i AS ({{ingest_incidents}})
SELECT district, count(*) AS n_arrests FROM i WHERE primary_type = 'THEFT' AND arrest = 'true' GROUP BY district
