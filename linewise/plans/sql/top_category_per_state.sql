WITH c AS ({{ingest_calls}}), z AS ({{ingest_zipcodes}})
, k AS (SELECT z.state, c.category, count(*) AS n_calls FROM c JOIN z USING (zip) GROUP BY z.state, c.category),
  r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY n_calls DESC, category) AS rk,
               sum(n_calls) OVER (PARTITION BY state) AS tot FROM k)
SELECT state, category, n_calls, CAST(tot AS BIGINT) AS n_state_calls, n_calls / tot AS share FROM r WHERE rk = 1
