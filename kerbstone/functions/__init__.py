"""Scalar expressions built as Spark SQL strings.

Each function takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``expr``. Rules apply to
every column of wide tables, and passing one string per column to the JVM is about ten times faster than
building the same expression from ``Column`` objects.
"""
