WITH f AS ({{ingest_flights}})
SELECT count(*) FILTER (WHERE dep_delay > 0) AS n_dep_delayed, count(*) FILTER (WHERE arr_delay > 0) AS n_arr_delayed,
       CAST(count(*) FILTER (WHERE dep_delay > 0) * 100 // nullif(count(*), 0) AS BIGINT) AS pct_dep_delayed,
       CAST(count(*) FILTER (WHERE arr_delay > 0) * 100 // nullif(count(*), 0) AS BIGINT) AS pct_arr_delayed FROM f
