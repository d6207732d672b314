WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
, ya AS (SELECT year, sum(amount) // count(*) AS m FROM a GROUP BY year),
  yb AS (SELECT year, sum(amount) // count(*) AS m FROM b GROUP BY year)
SELECT year, CAST((ya.m + yb.m) // 2 AS BIGINT) AS avg_amount FROM ya JOIN yb USING (year)
