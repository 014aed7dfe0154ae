"""Scalar and aggregate expressions.

The helpers take and return Spark SQL strings, for use with ``selectExpr``, ``where`` and
``named_columns``. A string reaches the JVM in one call, which keeps plans over many features quick
to build.
"""
