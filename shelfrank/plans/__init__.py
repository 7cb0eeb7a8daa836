"""Predefined queries over a directory of the shop's tables; each takes ``(spark, data_dir)``.

Queries that run a job write to a new work folder, then read back and return the output. Where a
result can be expressed in SQL, a ``*_SQL`` constant next to the query provides an unoptimised DuckDB
reference implementation. The tests compare the two.
"""
