"""Scalar and aggregate expressions for spherical geometry, text, classification and confidence tiers.

Most functions take a Spark SQL expression string, usually a column name, and return an expression
string for ``selectExpr``, ``where`` or ``expr``. This keeps formulas readable and sends even a
large expression to the JVM in a single Py4J call.
"""
