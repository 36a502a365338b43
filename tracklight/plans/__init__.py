"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; call the underlying job directly to
choose the output path. Each ``<module>_sql`` module holds brute-force DuckDB SQL reference queries that the tests
compare against the results of ``<module>``.
"""
