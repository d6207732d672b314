"""linewise: typed tables and reports from messy delimited text, on Spark.

Subpackages:

* ``functions`` - column expressions that cut typed values out of raw text;
* ``sources`` - line tables, the eight ingestion jobs and durable storage;
* ``operators`` - reusable DataFrame operators (cleaning, ranking, pair
  statistics, sketches, upserts);
* ``plans`` - the reports and whole jobs for ledgers, incidents, calls,
  flights and movies;
* ``streaming`` - Structured Streaming versions of the ingest and count jobs.
"""
