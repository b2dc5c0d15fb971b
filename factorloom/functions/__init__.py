"""Scalar SQL expression builders.

Each function takes column names or SQL expressions and returns a Spark SQL expression string for
``selectExpr``, ``where`` or ``functions.expr``. The whole expression is sent to the JVM in one call, which
keeps wide plans fast to build. The expressions never raise on invalid data: missing values are always NULL.
"""
