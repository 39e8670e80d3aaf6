"""Predefined jobs that run on a directory of input tables.

Each job takes a Spark session and the directory, and returns its result as a DataFrame. Jobs that
persist data also take ``store_path``; without it they use a temporary store that lasts for the
lifetime of the application. When rerun on the same store, a job that maintains a rollup or a table
resumes from the stored state, or fails if resuming could double-count data.

Each job module has a companion ``<module>_sql`` module with DuckDB reference queries that recompute
the same results from scratch. The tests compare the two.
"""
