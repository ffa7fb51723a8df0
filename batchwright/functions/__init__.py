"""Scalar SQL expression builders.

Each function takes a Spark SQL expression string and returns another. One definition therefore
works with ``selectExpr``, ``F.expr`` and the registered SQL functions, and a forty-column
projection needs one JVM call instead of several hundred.
"""
