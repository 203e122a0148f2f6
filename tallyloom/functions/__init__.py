"""Spark SQL expression builders.

Feature tables have hundreds of columns, and wide tables have thousands. Each ``Column`` object takes
several JVM calls to build, so these builders return SQL strings for ``selectExpr`` and ``expr``.
Arguments named ``column`` or ``columns`` are unquoted column names; all others are SQL expressions.
"""
