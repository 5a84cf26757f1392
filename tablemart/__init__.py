"""tablemart: batch sales analytics and partitioned tables on Spark.

The package reads typed sales data (CSV lines, Parquet, JSON), derives dates,
amounts and price bands, computes category, region and top-product reports,
publishes the results as partitioned datasets and catalog tables, and loads,
appends and overwrites single partitions of year/month tables.  Everything is
expressed with Spark's DataFrame, SQL and catalog APIs, so the work runs on the
cluster and Catalyst plans it.

Sub-packages:

* ``functions``  column expressions (dates, money, price bands, CSV fields, specs)
* ``sources``    readers and writers for files, landed CSV lines and tables
* ``operators``  enrichment, reports, top-k, de-duplication, partition writes,
                 catalog operations
* ``plans``      end-to-end jobs composed from the operators
* ``streaming``  Structured Streaming versions of the ingest and ETL jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
