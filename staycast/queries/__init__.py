"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Each module has a matching ``*_sql`` module with equivalent queries in plain DuckDB SQL. The tests compare the results.
"""
