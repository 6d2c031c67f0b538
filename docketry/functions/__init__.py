"""Row-level Spark SQL expression builders.

Every function here takes Spark SQL expressions (usually just column names) and returns a Spark SQL expression,
ready for ``selectExpr`` or ``pyspark.sql.functions.expr``. They use built-in functions only, so they run in the
JVM, need no shuffle, and work on both batch and streaming DataFrames.
"""
