"""Portfolio performance, cohort and deposit reporting on Spark DataFrames.

The package turns wealth-management data (cumulative returns, NAV, a cash
ledger, cohort member lists and allocation snapshots) into reports with one
Spark plan per report: cohorts, report dates and labels are columns, never
driver-side loops.

Layout:

* ``sources``   -- table schemas and readers/writers for Parquet, CSV and JSON files
* ``functions`` -- column expressions (dates, labels, transaction types, JSON)
* ``operators`` -- DataFrame -> DataFrame building blocks, one module per topic
* ``plans``     -- batch load and merge jobs that write tables
* ``streaming`` -- Structured Streaming jobs that keep tables current
* ``reports``   -- ready-made reports of ``(spark, tables_dir)`` with default parameters
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "reports"]
