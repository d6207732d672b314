WITH c AS ({{ingest_calls}}), z AS ({{ingest_zipcodes}})
SELECT zip, count(*) AS n_calls FROM c WHERE zip NOT IN (SELECT zip FROM z) GROUP BY zip
