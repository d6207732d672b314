-- Valid rows of ledger system 1: split on every comma, year = last four
-- characters of the date, amount = first run of digits.
SELECT line_no, f[1] AS account_id, f[2] AS name, right(f[3], 4) AS year, f[4] AS txn_type,
       TRY_CAST(regexp_extract(f[5], '[0-9]+', 0) AS BIGINT) AS amount
FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ledger_a_lines WHERE NOT contains(line, 'Account_id'))
WHERE len(f) >= 5 AND length(f[3]) >= 4
  AND TRY_CAST(regexp_extract(f[5], '[0-9]+', 0) AS BIGINT) IS NOT NULL
