-- Balances with row counts per account across both ledgers.
WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}}),
s AS (SELECT account_id, CASE WHEN txn_type = 'D' THEN -amount ELSE amount END AS amount FROM a
      UNION ALL
      SELECT account_id, CASE WHEN txn_type = 'D' THEN -amount ELSE amount END FROM b)
SELECT account_id, CAST(sum(amount) AS BIGINT) AS balance, count(*) AS n_txns FROM s GROUP BY account_id
