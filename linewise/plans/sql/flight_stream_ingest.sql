-- The drained flight stream holds exactly the ingested flights.
{{ingest_flights}}
