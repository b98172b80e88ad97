"""Predefined queries, grouped by topic. Each takes a Spark session and the source data directory.

Queries that write data use a temporary warehouse under ``spark.checkpoint.dir``; call the underlying
job to write to a persistent one. The ``.sql`` files alongside the queries are equivalent DuckDB
implementations, and the tests compare the results of the two.
"""
