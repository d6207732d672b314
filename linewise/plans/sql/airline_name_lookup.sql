WITH f AS ({{ingest_flights}})
, names(code, airline_name) AS (VALUES ('B6', 'JetBlue Airways'), ('UA', 'United airlines_Inc'),
  ('AA', 'American airlines_Inc'), ('US', 'US Airways_Inc'), ('F9', 'Frontier Airlines_Inc'),
  ('OO', 'Skywest Airlines_Inc'), ('AS', 'Alaska Airlines_Inc'), ('NK', 'Spirit Airlines_Inc'),
  ('WN', 'Southwest AirlinesCo.'), ('DL', 'Delta Air Lines_Inc'), ('EV', 'Atlantic SoutheastAirlines'),
  ('HA', 'Hawaiian Airlines_Inc'), ('MQ', 'American Eagle Airlines_Inc'), ('VX', 'virgin America'))
SELECT f.line_no, f.airline, coalesce(n.airline_name, f.airline) AS airline_name FROM f LEFT JOIN names n ON n.code = f.airline
