"""Readers for the input tables and for hourly gzip archives of JSON lines."""
