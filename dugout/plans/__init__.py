"""Queries and jobs. A query takes a SparkSession and the input table directory, and returns a DataFrame.

Each ``<name>_sql`` module reimplements the queries of ``<name>`` in DuckDB SQL, as an independent reference for tests.
"""
