-- Valid ratings with the UTC year of the epoch-seconds timestamp.
SELECT line_no, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id,
       CAST(f[3] AS DOUBLE) AS rating,
       lpad(CAST(year(make_timestamp(CAST(f[4] AS BIGINT) * 1000000)) AS VARCHAR), 4, '0') AS year
FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rating_lines WHERE NOT contains(line, 'movieId'))
WHERE len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
