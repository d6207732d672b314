-- Flights, cancellations and diversions per airline and month, gapped lines included.
WITH f AS (SELECT string_split(line, ',') AS f FROM flight_lines WHERE NOT contains(line, 'YEAR')),
c AS (SELECT f[5] AS airline, TRY_CAST(f[1] AS INTEGER) AS y, TRY_CAST(f[2] AS INTEGER) AS m, f[24] AS diverted, f[25] AS cancelled
      FROM f WHERE len(f) >= 25 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+'))
SELECT airline, make_date(y, m, 1) AS month, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = '1') AS n_cancelled,
       count(*) FILTER (WHERE diverted = '1') AS n_diverted,
       count(*) FILTER (WHERE cancelled = '0' AND diverted = '0') / count(*) AS completed_share
FROM c WHERE y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND diverted IN ('0', '1') AND cancelled IN ('0', '1')
GROUP BY ALL
