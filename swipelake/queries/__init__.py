"""Predefined queries over a feed archive, each a function of ``(spark, archive)``.

A query passes the archive's tables to an operator or job and returns the result. Jobs that write
tables or run streams use a workspace in the shared directory, so the archive is never modified.

Where a result can be expressed in SQL, the DuckDB equivalent follows the query as ``<NAME>_SQL``.
It is a deliberately simple reference implementation that the tests compare the query against.
"""
