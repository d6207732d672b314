WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
SELECT a.account_id, a.amount + b.amount AS pair_amount FROM a JOIN b USING (account_id)
