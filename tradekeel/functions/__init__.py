"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL expression strings, so they can be composed and used in
``selectExpr``, ``where`` and ``spark.sql``. The expressions use only built-ins that run in the JVM,
and none depends on the session's time zone or ANSI mode.
"""
