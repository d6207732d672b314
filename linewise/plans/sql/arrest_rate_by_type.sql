WITH i AS ({{ingest_incidents}})
SELECT primary_type, count(*) AS n_incidents, count(*) FILTER (WHERE arrest = 'true') AS n_arrests,
       count(*) FILTER (WHERE arrest = 'true') * 100.0 / count(*) AS pct_arrested FROM i GROUP BY primary_type
