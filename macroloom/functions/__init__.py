"""Scalar SQL expression builders.

Each takes and returns Spark SQL expression strings, so the same definition works in ``selectExpr``,
higher-order function lambdas and ad hoc SQL. All of them compile to built-in expressions.
"""
