"""feedyard: batch and streaming ETL for partner file feeds and account extracts on Apache Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  column expressions (whitespace stripping, encodings, file times, paths)
* ``sources``    readers: delimited and fixed-width extracts, workbooks, file listings, JDBC
* ``operators``  ordered steps, first-match lookups, manifests and routing, file jobs, sinks, checks
* ``streaming``  Structured Streaming jobs with checkpoints
* ``plans``      ready-made jobs over named tables, each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
