-- Valid emergency calls: lines holding 'lat' or ',,' are dropped; the title
-- is cut to its text before the first colon.
SELECT line_no, CAST(f[1] AS DOUBLE) AS latitude, CAST(f[2] AS DOUBLE) AS longitude,
       f[3] AS description, CAST(f[4] AS INTEGER) AS zip, split_part(f[5], ':', 1) AS category,
       f[6] AS called_at, f[7] AS township, f[8] AS address, CAST(f[9] AS INTEGER) AS e
FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM call_lines
      WHERE NOT contains(line, 'lat') AND NOT contains(line, ',,'))
WHERE len(f) >= 9 AND regexp_full_match(f[1], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[2], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
  AND contains(f[5], ':')
