"""Idempotent batch jobs that write tables. Each takes DataFrames and a destination."""
