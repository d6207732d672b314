WITH i AS ({{ingest_incidents}})
SELECT fbi_code, count(*) AS n_incidents FROM i GROUP BY fbi_code
