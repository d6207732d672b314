WITH c AS ({{ingest_calls}}), z AS ({{ingest_zipcodes}})
SELECT z.state, c.category, count(*) AS n_calls FROM c JOIN z USING (zip) GROUP BY z.state, c.category
