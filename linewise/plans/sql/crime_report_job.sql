-- All incident count reports in one long table.
WITH i AS ({{ingest_incidents}}),
d AS (SELECT district, count(*) AS n FROM i GROUP BY district)
SELECT 'fbi_code' AS report, fbi_code AS key, count(*) AS n FROM i GROUP BY fbi_code
UNION ALL
SELECT 'theft_arrests', CAST(district AS VARCHAR), count(*) FROM i WHERE primary_type = 'THEFT' AND arrest = 'true' GROUP BY district
UNION ALL
SELECT 'narcotics', '', count(*) FROM i WHERE primary_type = 'NARCOTICS'
UNION ALL
SELECT 'district', CAST(district AS VARCHAR), n FROM d
UNION ALL
(SELECT 'top_district_label', CAST(district AS VARCHAR), n FROM d
 ORDER BY lpad(CAST(district AS VARCHAR), CAST(greatest(2, length(CAST(district AS VARCHAR))) AS INTEGER), ' ') DESC LIMIT 1)
