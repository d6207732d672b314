WITH i AS ({{ingest_incidents}})
SELECT count(*) AS n_cases FROM i WHERE primary_type = 'NARCOTICS'
