WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
SELECT 'a' AS ledger, count(*) AS n_txns, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount,
       CAST(CASE WHEN count(*) > 0 THEN sum(amount) // count(*) END AS BIGINT) AS avg_amount FROM a
UNION ALL
SELECT 'b', count(*), CAST(coalesce(sum(amount), 0) AS BIGINT),
       CAST(CASE WHEN count(*) > 0 THEN sum(amount) // count(*) END AS BIGINT) FROM b
