"""Column expression builders.

These functions take and return Spark SQL strings, so they work with `selectExpr`, `where`, `expr` and `spark.sql`,
and each expression is sent to the JVM in a single call rather than one call per operator.
"""
