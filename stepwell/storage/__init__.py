"""Parquet storage for rollups and event tables on the cluster's shared file system."""
