"""Predefined queries. Each takes a Spark session and a dataset directory, and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and never modify the
dataset. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
