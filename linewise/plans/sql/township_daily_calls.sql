-- Calls per township and day over one common calendar, beside the mean of the seven days before.
WITH c AS ({{ingest_calls}}),
t AS (SELECT township, CAST(try_strptime(called_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM c
      WHERE regexp_full_match(called_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
n AS (SELECT township, day, count(*) AS n FROM t WHERE day IS NOT NULL GROUP BY ALL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM n),
filled AS (SELECT township, day, coalesce(n, 0) AS n_calls
           FROM (SELECT DISTINCT township FROM n) CROSS JOIN calendar LEFT JOIN n USING (township, day))
SELECT township, day, n_calls,
       CASE WHEN count(*) OVER w = 7 THEN avg(n_calls) OVER w END AS prev_mean
FROM filled WINDOW w AS (PARTITION BY township ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
