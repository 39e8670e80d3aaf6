"""Vectorised helpers that run inside tasks, on one bounded slice of rows at a time."""
