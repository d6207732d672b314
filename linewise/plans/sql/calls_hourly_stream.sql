-- Valid calls per clock hour and category; malformed times are left out.
WITH c AS ({{ingest_calls}}),
t AS (SELECT category, try_strptime(called_at, '%Y-%m-%d %H:%M:%S') AS ts FROM c
      WHERE regexp_full_match(called_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT date_trunc('hour', ts) AS hour_start, category, count(*) AS n_calls FROM t
WHERE ts IS NOT NULL GROUP BY ALL
