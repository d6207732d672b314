-- Valid rows of ledger system 2: amount = field without its first character
-- and without ASCII whitespace, as a signed integer.
SELECT line_no, f[1] AS account_id, f[2] AS name, f[3] AS txn_mode, right(f[4], 4) AS year,
       f[5] AS txn_type, CAST(amt AS BIGINT) AS amount
FROM (
  SELECT line_no, f, regexp_replace(substr(f[6], 2), '[ \t\r\n\x0B\f]', '', 'g') AS amt
  FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM ledger_b_lines WHERE NOT contains(line, 'Account_id'))
)
WHERE len(f) >= 6 AND length(f[4]) >= 4 AND regexp_full_match(amt, '[+-]?[0-9]+') AND TRY_CAST(amt AS BIGINT) IS NOT NULL
