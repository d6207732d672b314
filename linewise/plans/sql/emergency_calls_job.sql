-- Calls per state and per city by category, in one long table.
WITH c AS ({{ingest_calls}}), z AS ({{ingest_zipcodes}})
SELECT 'state' AS level, z.state AS place, c.category, count(*) AS n_calls FROM c JOIN z USING (zip) GROUP BY z.state, c.category
UNION ALL
SELECT 'city', z.city, c.category, count(*) FROM c JOIN z USING (zip) GROUP BY z.city, c.category
