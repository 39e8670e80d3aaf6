"""Scalar helpers that build Spark SQL expression strings.

Rollup definitions are persisted with their data and loaded by other processes, so their
expressions are strings rather than ``Column`` objects. Every helper here takes and returns SQL
strings; pass the result to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
