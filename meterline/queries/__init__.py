"""All jobs and reports, as functions that take a Spark session and the fleet's data directory.

Jobs write their tables to scratch space and return the stored data. Each query that can be expressed in SQL has
a DuckDB reference statement defined next to it, which the tests compare with the Spark result.
"""
