"""Predefined queries over a data folder. Each takes ``(spark, data_folder)`` and returns a DataFrame.

Queries that write files use ``results_folder``, which defaults to a new folder in the shared scratch directory.
Queries expressible in SQL have an equivalent DuckDB query defined as a constant, and the tests compare the results.
"""
