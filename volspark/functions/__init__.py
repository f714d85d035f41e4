"""Scalar SQL expression builders.

Each takes and returns Spark SQL strings for ``selectExpr`` or ``functions.expr``. This sends a
whole expression to the JVM in one call, whereas ``Column`` arithmetic makes one call per operator.
"""
