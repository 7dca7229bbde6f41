"""Scalar functions that take and return Spark SQL expression strings.

They compose like Python functions, can be used in ``selectExpr``, ``where`` or ``spark.sql``, and
run in the JVM. Only the HTML parser in ``markup`` needs a Python worker.
"""
