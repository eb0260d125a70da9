"""Spark SQL expression builders for keys, times, names, CSV and JSON, for `selectExpr`, `where` and `expr`."""
