WITH z AS ({{ingest_zipcodes}})
SELECT zip, count(*) AS n_rows, list_sort(list(DISTINCT city)) AS cities, list_sort(list(DISTINCT state)) AS states
FROM z GROUP BY zip HAVING count(*) >= 2
