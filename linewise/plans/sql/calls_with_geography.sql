WITH c AS ({{ingest_calls}}), z AS ({{ingest_zipcodes}})
SELECT c.line_no, c.zip, c.category, z.state, z.city FROM c JOIN z USING (zip)
