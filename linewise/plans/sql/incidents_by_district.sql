WITH i AS ({{ingest_incidents}})
SELECT district, count(*) AS n_incidents FROM i GROUP BY district
