-- Valid zip rows: quotes and spaces removed before splitting.
SELECT line_no, CAST(f[1] AS INTEGER) AS zip, f[2] AS city, f[3] AS state,
       CAST(f[4] AS DOUBLE) AS latitude, CAST(f[5] AS DOUBLE) AS longitude,
       CAST(f[6] AS INTEGER) AS timezone, CAST(f[7] AS INTEGER) AS dst
FROM (
  SELECT line_no, string_split(regexp_replace(regexp_replace(
           replace(replace(line, '"', ''), ' ', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           ',+$', ''), ',') AS f
  FROM zipcode_lines WHERE NOT contains(line, 'zip'))
WHERE len(f) >= 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL AND regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?')
