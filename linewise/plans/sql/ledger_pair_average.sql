WITH a AS ({{ingest_ledger_a}}), b AS ({{ingest_ledger_b}})
SELECT count(*) AS n_pairs, CAST(coalesce(sum(a.amount + b.amount), 0) AS BIGINT) AS total_amount,
       CAST(sum(a.amount + b.amount) AS DOUBLE) / nullif(count(*), 0) AS avg_amount
FROM a JOIN b USING (account_id)
