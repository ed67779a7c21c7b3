"""Built-in queries: functions that take a SparkSession and a directory of input tables and return a DataFrame.

A query that wraps a job runs it against a scratch location and returns the published output.
Where a result can be expressed in SQL, a ``_SQL`` constant next to the query holds the equivalent
DuckDB statement. The library never runs these; the tests use them as reference implementations.
"""
