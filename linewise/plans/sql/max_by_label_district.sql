WITH i AS ({{ingest_incidents}})
SELECT district, count(*) AS n_incidents FROM i GROUP BY district ORDER BY lpad(CAST(district AS VARCHAR), CAST(greatest(2, length(CAST(district AS VARCHAR))) AS INTEGER), ' ') DESC LIMIT 1
