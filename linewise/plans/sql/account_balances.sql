WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
, s AS (
  SELECT 'a' AS ledger, line_no, account_id, txn_type, year,
         CASE WHEN txn_type = 'D' THEN -amount ELSE amount END AS amount FROM a
  UNION ALL
  SELECT 'b', line_no, account_id, txn_type, year,
         CASE WHEN txn_type = 'D' THEN -amount ELSE amount END FROM b)
, bal AS (SELECT account_id, CAST(sum(amount) AS BIGINT) AS balance FROM s GROUP BY account_id)
SELECT account_id, balance FROM bal
