"""Scalar data cleaning rules implemented as native Spark expressions.

Each function takes a column name or SQL expression and returns a ``Column``. Rules shared with the
persistent SQL views are defined once as SQL strings, in functions with the ``_sql`` suffix.
"""
