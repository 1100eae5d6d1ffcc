"""ledgerlens: profiling, validation and layered analytics of retail-banking data on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   – readers for the raw extracts, daily CSV feed lines, topic messages,
  the catalog and JDBC databases.
* ``functions`` – column expressions shared by the jobs (CSV field splitting, strict
  date and decimal parsing, validity rules, the city-to-state lookup).
* ``operators`` – generic building blocks: frequencies, null and key profiles,
  orphan and rule checks, exact and approximate summaries, deduplication,
  skew-safe running totals.
* ``plans``     – the jobs a data team runs, each taking ``(spark, root)`` where
  ``root`` holds the raw tables as Parquet.
* ``streaming`` – Structured Streaming versions of the bronze/silver/gold flow.
"""

__version__ = "0.1.0"
