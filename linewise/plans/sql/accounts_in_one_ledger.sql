WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
, s AS (
  SELECT 'a' AS ledger, line_no, account_id, txn_type, year,
         amount FROM a
  UNION ALL
  SELECT 'b', line_no, account_id, txn_type, year,
         amount FROM b)
SELECT account_id, min(ledger) AS ledger, count(*) AS n_txns, CAST(sum(amount) AS BIGINT) AS total_amount
FROM s GROUP BY account_id HAVING min(ledger) = max(ledger)
