WITH i AS ({{ingest_incidents}})
SELECT district, year, primary_type, count(*) AS n_incidents, count(*) FILTER (WHERE arrest = 'true') AS n_arrests
FROM i GROUP BY district, year, primary_type
