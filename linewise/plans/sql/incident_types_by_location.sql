WITH i AS ({{ingest_incidents}})
SELECT location, list_sort(list(primary_type)) AS types, count(*) AS n_incidents FROM i GROUP BY location
