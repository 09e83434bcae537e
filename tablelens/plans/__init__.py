"""Ready-to-run analysis jobs.  Each job takes a Spark session and the folder holding the raw
tables (``campaigns.parquet``, ``rides.parquet``, ``participation.parquet``) and returns a
DataFrame.  Where a job's result can be stated in SQL, the module also carries that SQL as a
constant, which the tests run in DuckDB over the same tables."""
