-- Valid flights: header and gapped lines dropped; 2400 becomes 0000.
SELECT line_no, f[1] || '-' || f[2] || '-' || f[3] AS flight_date, f[5] AS airline,
       f[6] AS flight_no, f[8] AS origin, f[9] AS dest,
       CASE WHEN f[11] = '2400' THEN '0000' ELSE f[11] END AS dep_time,
       CAST(f[12] AS DOUBLE) AS dep_delay,
       CASE WHEN f[22] = '2400' THEN '0000' ELSE f[22] END AS arr_time,
       CAST(f[23] AS DOUBLE) AS arr_delay, CAST(f[17] AS DOUBLE) AS air_time,
       CAST(f[18] AS DOUBLE) AS distance
FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM flight_lines
      WHERE NOT contains(line, 'YEAR') AND NOT regexp_matches(line, '[A-Za-z0-9],{2,}[A-Za-z0-9]'))
WHERE len(f) >= 23 AND regexp_full_match(f[12], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[17], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[18], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[23], '[+-]?[0-9]+([.][0-9]+)?')
