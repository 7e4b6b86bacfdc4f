"""Named queries over a data directory: each is a function ``(spark, data_dir)`` that returns a DataFrame.

Where plain SQL can express a query's result for its default dates, a ``<NAME>_SQL`` constant next to it
holds the reference SQL in DuckDB's dialect. That SQL is written for clarity rather than scale, and the tests
validate the query against it.
"""
