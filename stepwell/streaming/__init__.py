"""Structured Streaming jobs that keep tables and rollups up to date.

None of the jobs sets a watermark: buckets are never finalized, so late data of any age updates its
bucket. State is kept in the store rather than in the stream, so batch jobs and SQL can read it.
"""
