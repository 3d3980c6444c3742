"""Reusable Spark SQL expression builders.

Each function takes Spark SQL expression strings and returns one for use in ``selectExpr``,
``where`` or ``F.expr``. This lets wide feature tables be defined in a few calls and run in the JVM.
"""
