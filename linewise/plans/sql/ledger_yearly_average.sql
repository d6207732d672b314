WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
SELECT 'a' AS ledger, year, CAST(sum(amount) // count(*) AS BIGINT) AS avg_amount FROM a GROUP BY year
UNION ALL
SELECT 'b', year, CAST(sum(amount) // count(*) AS BIGINT) FROM b GROUP BY year
