"""Spark SQL expression builders.

Each builder takes and returns SQL strings, so it works with `selectExpr`, `where`, `expr` and
`spark.sql`, and a wide projection needs one JVM call instead of hundreds.
"""
