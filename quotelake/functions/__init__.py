"""Builders for domain-specific scalar and aggregate expressions.

Each builder takes SQL expression strings (usually column names) and returns a SQL string that uses only
built-in functions. The same definition therefore works in ``selectExpr``, ``where``,
:func:`columns.aliased_exprs` and, through :func:`catalog.register_functions`, plain SQL queries.
"""
