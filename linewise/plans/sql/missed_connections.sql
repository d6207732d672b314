-- Every planned change of flights, from all pairs at an airport.
WITH valid AS ({{ingest_flights}}),
f AS (SELECT v.origin, v.dest, v.dep_delay, v.arr_delay, string_split(line, ',') AS f
      FROM valid v JOIN flight_lines USING (line_no)),
t AS (SELECT *, try_strptime(f[1] || '-' || f[2] || '-' || f[3], '%Y-%m-%d') AS day,
             CASE WHEN f[10] = '2400' THEN '0000' ELSE f[10] END AS leaves, CASE WHEN f[21] = '2400' THEN '0000' ELSE f[21] END AS lands FROM f),
m AS (SELECT origin, dest, dep_delay, arr_delay,
             epoch(day) / 60 + CAST(leaves[1:2] AS INTEGER) * 60 + CAST(leaves[3:4] AS INTEGER) AS leaves,
             epoch(day) / 60 + CAST(lands[1:2] AS INTEGER) * 60 + CAST(lands[3:4] AS INTEGER)
                 + CASE WHEN lands < leaves THEN 1440 ELSE 0 END AS lands
      FROM t WHERE day IS NOT NULL AND regexp_full_match(leaves, '([01][0-9]|2[0-3])[0-5][0-9]')
               AND regexp_full_match(lands, '([01][0-9]|2[0-3])[0-5][0-9]'))
SELECT a.dest AS airport, count(*) AS n_connections,
       count(*) FILTER (WHERE a.lands + a.arr_delay > b.leaves + b.dep_delay) AS n_missed, n_missed / n_connections AS missed_share
FROM m a JOIN m b ON b.origin = a.dest AND b.dest <> a.origin AND b.leaves BETWEEN a.lands + 45 AND a.lands + 180
GROUP BY a.dest
