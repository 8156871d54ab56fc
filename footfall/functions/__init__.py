"""Spark SQL expression builders. All use built-in Spark functions and run in the JVM.

Expressions are SQL strings for use with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
A string reaches the JVM in one call, whereas a ``Column`` needs about ten calls per operator, which
adds seconds for plans of this size. Arguments must be column names or the output of other builders;
wrap any other expression in parentheses.
"""
