-- Valid movie listings: quote-aware split, genres on '|', positional year.
SELECT line_no, CAST(f[1] AS INTEGER) AS movie_id, f[2] AS title,
       CASE WHEN regexp_replace(f[3], '[|]+$', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(regexp_replace(f[3], '[|]+$', ''), '|') END AS genres,
       left(regexp_replace(right(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), length(regexp_replace(right(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) - 1) AS year
FROM (SELECT line_no, list_transform(
      string_split(array_to_string(list_transform(string_split(regexp_replace(line, ',+$', ''), '"'),
        lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"'), ','),
      lambda x: replace(regexp_replace(replace(x, chr(1), ','), '^"(.*)"$', '\1'), '""', '"')) AS f
  FROM movie_lines WHERE NOT contains(line, 'movieId'))
WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND length(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 5
