"""Predefined queries. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query applies library code to the tables in a data directory and writes any output to a new
directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a DuckDB
reference query in an adjacent ``.sql`` file of the same name, and the tests compare the results.
"""
