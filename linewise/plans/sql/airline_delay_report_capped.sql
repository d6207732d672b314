-- The flagship report over the first 400,000 kept lines in line_no order.
WITH kept AS (
  SELECT line_no, line FROM flight_lines
  WHERE NOT contains(line, 'YEAR') AND NOT regexp_matches(line, '[A-Za-z0-9],{2,}[A-Za-z0-9]')
  ORDER BY line_no LIMIT 400000),
f AS (SELECT line_no, f[1] || '-' || f[2] || '-' || f[3] AS flight_date, f[5] AS airline,
       f[6] AS flight_no, f[8] AS origin, f[9] AS dest,
       CASE WHEN f[11] = '2400' THEN '0000' ELSE f[11] END AS dep_time,
       CAST(f[12] AS DOUBLE) AS dep_delay,
       CASE WHEN f[22] = '2400' THEN '0000' ELSE f[22] END AS arr_time,
       CAST(f[23] AS DOUBLE) AS arr_delay, CAST(f[17] AS DOUBLE) AS air_time,
       CAST(f[18] AS DOUBLE) AS distance
FROM (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM kept
      WHERE NOT contains(line, 'YEAR') AND NOT regexp_matches(line, '[A-Za-z0-9],{2,}[A-Za-z0-9]'))
WHERE len(f) >= 23 AND regexp_full_match(f[12], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[17], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[18], '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(f[23], '[+-]?[0-9]+([.][0-9]+)?'))
, names(code, airline_name) AS (VALUES ('B6', 'JetBlue Airways'), ('UA', 'United airlines_Inc'),
  ('AA', 'American airlines_Inc'), ('US', 'US Airways_Inc'), ('F9', 'Frontier Airlines_Inc'),
  ('OO', 'Skywest Airlines_Inc'), ('AS', 'Alaska Airlines_Inc'), ('NK', 'Spirit Airlines_Inc'),
  ('WN', 'Southwest AirlinesCo.'), ('DL', 'Delta Air Lines_Inc'), ('EV', 'Atlantic SoutheastAirlines'),
  ('HA', 'Hawaiian Airlines_Inc'), ('MQ', 'American Eagle Airlines_Inc'), ('VX', 'virgin America'))
SELECT f.airline, coalesce(any_value(n.airline_name), f.airline) AS airline_name, count(*) AS n_flights,
       count(*) FILTER (WHERE dep_delay > 0) AS n_delayed,
       count(*) FILTER (WHERE dep_delay > 0) * 100.0 / count(*) AS pct_delayed,
       avg(dep_delay) FILTER (WHERE dep_delay > 0) AS avg_delay
FROM f LEFT JOIN names n ON n.code = f.airline GROUP BY f.airline
