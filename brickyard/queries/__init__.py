"""Named queries over a folder of raw extracts.

Each public function takes ``(spark, folder)``, where ``folder`` holds one
Parquet file per raw extract, and returns a DataFrame.  Queries that describe
a load take the load's ``as_of`` date and timestamp as keyword arguments; by
default they preview a load dated today (UTC) and stamped at its midnight, so
that two runs on one day give identical rows.

Most modules also hold the query's result written as plain SQL over the raw
extracts (constants ending in ``_SQL``), used by the test-suite as an
independent statement of what each query returns.
"""
