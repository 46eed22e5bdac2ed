"""climstar: weather-station data to a daily climate-risk star schema, on Spark.

The package loads raw station readings, precipitation notices and station
workbooks; cleans, deduplicates and enriches them; derives daily drought and
risk indicators per station; and serves a star schema with named metrics,
rollups, dashboard queries and data-quality checks. Everything is expressed
with DataFrame operations so that Spark plans and distributes the work.

Layout:

* ``functions`` - column expressions (text parsing, calendar, indicators).
* ``operators`` - reusable DataFrame operators (dedup, rejects, keys, series).
* ``sources``   - readers and writers (Parquet tables, CSV/JSON/XLSX files,
  the warehouse store, JDBC export).
* ``plans``     - the jobs and queries composed from the above.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
