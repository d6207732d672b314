-- Valid incident rows: commas inside double quotes do not split; blank
-- coordinates default; integer fields must be integers.
SELECT line_no,
       CAST(f[1] AS INTEGER) AS case_id,
       f[2] AS case_no,
       f[3] AS occurred_at,
       f[4] AS block,
       f[5] AS iucr,
       f[6] AS primary_type,
       f[7] AS description,
       f[8] AS place_type,
       f[9] AS arrest,
       f[10] AS domestic,
       CAST(f[11] AS INTEGER) AS beat,
       CAST(f[12] AS INTEGER) AS district,
       CAST(f[13] AS INTEGER) AS ward,
       CAST(f[14] AS INTEGER) AS community,
       f[15] AS fbi_code,
       CAST(CASE WHEN f[16] = '' THEN '0' ELSE f[16] END AS INTEGER) AS x_coord,
       CAST(CASE WHEN f[17] = '' THEN '0' ELSE f[17] END AS INTEGER) AS y_coord,
       CAST(f[18] AS INTEGER) AS year,
       f[19] AS updated_at,
       CASE WHEN f[20] = '' THEN '00.000000000' ELSE f[20] END AS latitude,
       CASE WHEN f[21] = '' THEN '00.000000000' ELSE f[21] END AS longitude,
       f[22] AS location
FROM (SELECT line_no, list_transform(
      string_split(array_to_string(list_transform(string_split(line, '"'),
        lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"'), ','),
      lambda x: replace(regexp_replace(replace(x, chr(1), ','), '^"(.*)"$', '\1'), '""', '"')) AS f
  FROM incident_lines)
WHERE len(f) >= 22
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[12], '[+-]?[0-9]+') AND TRY_CAST(f[12] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[13], '[+-]?[0-9]+') AND TRY_CAST(f[13] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[14], '[+-]?[0-9]+') AND TRY_CAST(f[14] AS INTEGER) IS NOT NULL
  AND (f[16] = '' OR (regexp_full_match(f[16], '[+-]?[0-9]+') AND TRY_CAST(f[16] AS INTEGER) IS NOT NULL))
  AND (f[17] = '' OR (regexp_full_match(f[17], '[+-]?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL))
  AND regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL
