"""tablelens: cleaning, profiling and binary-classification analysis of large tables on Spark.

Every operator is a plain function over Spark DataFrames (or Columns) that composes with
``DataFrame.transform``.  Heavy work stays inside Spark: filters and projections reach the
Parquet scan, aggregates run with map-side partial aggregation, and model fits use MLlib.
Only bounded results (level lists, p x p matrices, tree nodes, metrics) reach Python.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
