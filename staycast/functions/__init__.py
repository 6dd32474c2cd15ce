"""Row-level expressions.

Most are Spark SQL strings for ``selectExpr``, ``where`` and ``F.expr``. The tables are wide, and a
SQL string costs one JVM call per expression, whereas ``Column`` objects cost one per operation.
"""
