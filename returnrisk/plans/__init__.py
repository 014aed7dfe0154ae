"""Predefined queries with the signature ``query(spark, folder)``, using default parameters.

Each query reads its input tables from ``folder``. Any output is written under
``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to
the query provides a DuckDB reference implementation; the tests compare the two.
"""
